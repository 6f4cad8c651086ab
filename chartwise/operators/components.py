"""Connected parts of a network, and distances in it, from who belongs to what.

A network is given as links (``group``, ``member``): members of one group are
neighbours. Groups may be of any size, as their members are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.session import materialize


def circles(links: DataFrame) -> DataFrame:
    """Columns ``member`` and ``circle``, the smallest member that chains of neighbours reach.

    Members pass the smallest name they know on to their groups and take the
    smallest one back; each also takes over what the member of that name
    knows, so names travel in leaps and long chains need few passes.
    """
    links = materialize(links.select("group", "member").distinct())
    known = materialize(links.groupBy("member").agg(F.col("member").alias("circle")))
    while True:
        heard = links.join(known, "member").groupBy("group").agg(F.min("circle").alias("heard"))
        told = links.join(heard, "group").groupBy("member").agg(F.min("heard").alias("heard"))
        # The old name learns the new one too, and with it everybody who goes by the old one.
        passed = known.join(told, "member")
        renamed = passed.groupBy("circle").agg(F.min("heard").alias("newest"))
        step = materialize(passed.join(renamed, "circle").select("member", "circle", F.least("heard", "newest").alias("next")))
        leap = step.select(F.col("member").alias("next"), F.col("next").alias("beyond"))
        after = materialize(step.join(leap, "next").select("member", F.col("beyond").alias("circle"), (
            F.col("beyond") != F.col("circle")).alias("moved")))
        known = after.drop("moved")
        if after.where("moved").isEmpty():
            return known


def steps_from(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Columns ``member`` and ``steps``, the fewest links to any of ``starts`` (column ``member``).

    Members that no start reaches are left out. Each pass goes one link
    further and drops the groups it went through, so every link is followed once.
    """
    left = materialize(links.select("group", "member").distinct())
    edge = materialize(starts.select("member").distinct())
    reached, steps = edge.withColumn("steps", F.lit(0)), 0
    while not edge.isEmpty():
        steps += 1
        passed = materialize(left.join(edge, "member", "left_semi").select("group").distinct())
        # Whoever was reached before the last pass has no group left.
        edge = materialize(left.join(passed, "group", "left_semi").select("member").distinct().join(edge, "member", "left_anti"))
        left = materialize(left.join(passed, "group", "left_anti"))
        reached = reached.union(edge.withColumn("steps", F.lit(steps)))
    return reached
