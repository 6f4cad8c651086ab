"""Ranks inside groups of any size, without sorting a group in one task.

Approximate quantiles cut each group's values into slots: one for each cut
value itself and one for what lies between two cuts. Counts of the slots give
the rows before each; only the rows between two cuts are sorted, slot by slot.
A value that very many rows share is a cut, so its rows need no sorting and
are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.session import materialize

#: Cuts of each group; a slot holds about one row of this many.
CUTS = 63
#: Tasks that the rows of one cut value are spread over.
SPREAD = 32


def with_position(df: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``<name>_below`` (rows of the group with a smaller value) and ``<name>_ties`` (with an equal one).

    ``groups`` are a few fixed groups, columns, say, whose sizes may be very
    unequal; they and ``value`` must not be null. The result is stored.
    """
    probs = [(k + 1) / (CUTS + 1) for k in range(CUTS)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(F.col(value).cast("double"), probs, 10_000).alias("_cuts"))
    # Twice the cuts below the value, and one more on a cut. One text instead of a hundred column objects.
    slot = F.expr("2 * ({}) + int(array_contains(_cuts, double(`{}`)))".format(
        " + ".join(f"int(double(`{value}`) > _cuts[{k}])" for k in range(CUTS)), value))
    # One row for each group, and later one for each slot.
    placed = df.join(F.broadcast(cuts), list(groups)).withColumn("_slot", slot).drop("_cuts")
    before = Window.partitionBy(*groups).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy(*groups, "_slot").agg(F.count("*").alias("_size")).withColumn(
        "_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    is_cut = F.col("_slot") % 2 == 1
    placed = placed.withColumn("_part", F.when(is_cut, F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD))).otherwise(0))
    inside = Window.partitionBy(*groups, "_slot", "_part").orderBy(value)
    below, ties = F.rank().over(inside) - 1, F.count("*").over(inside.rangeBetween(Window.currentRow, Window.currentRow))
    ranked = placed.withColumn("_below", below).withColumn("_ties", ties).join(F.broadcast(slots), [*groups, "_slot"])
    return materialize(ranked.select(
        *df.columns, (F.col("_before") + F.when(is_cut, 0).otherwise(F.col("_below"))).alias(f"{name}_below"),
        F.when(is_cut, F.col("_size")).otherwise(F.col("_ties")).alias(f"{name}_ties")))


def mean_rank(name: str) -> Column:
    """Rank from 1 on, the same for equal values, from the columns that ``with_position`` adds."""
    return F.col(f"{name}_below") + (F.col(f"{name}_ties") + 1) / 2
