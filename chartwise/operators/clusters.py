"""k-means over numeric columns.

Spark's own k-means finds the centres. It may leave a group empty or stop
early, so rounds over the rows follow, one aggregation each, until every group
has rows and its centre is their mean. That takes two rounds as a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that may still change their group when the rounds end, as a share of all.
MOVING = 0.001
#: Squared distance, next to the squared values, up to which a row is its centre.
ROUNDING = 1e-24


def scaled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column as (x - average) / sample standard deviation; a constant one becomes 0."""
    stats = df.agg(*[f(c).alias(f"{name}_{c}") for c in columns
                     for name, f in (("mean", F.avg), ("sd", F.stddev_samp), ("lo", F.min), ("hi", F.max))]).first()

    def scale(c: str) -> Column:
        if stats[f"lo_{c}"] == stats[f"hi_{c}"]:
            return F.lit(0.0)
        return (F.col(c) - stats[f"mean_{c}"]) / stats[f"sd_{c}"]

    return df.select(*[scale(c).alias(c) if c in columns else c for c in df.columns])


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> str:
    return " + ".join(f"(`{c}` - ({v!r}D)) * (`{c}` - ({v!r}D))" for c, v in zip(columns, centre))


def nearest(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """The nearest centre's squared distance ``d2`` and number ``g`` (from 0)."""
    # One text instead of hundreds of column objects.
    return F.expr("array_min(array({}))".format(", ".join(
        f"named_struct('d2', {squared_distance(columns, c)}, 'g', {g})" for g, c in enumerate(centres))))


def library_centres(points: DataFrame, columns: Sequence[str], k: int, seed: int) -> list[tuple[float, ...]]:
    """Centres by Spark's k-means with spread-out seeding; fewer than ``k`` if fewer rows differ."""
    rows = points.select(array_to_vector(F.array(*columns)).alias("features"))
    return [tuple(map(float, c)) for c in KMeans(k=k, seed=seed, maxIter=200).fit(rows).clusterCenters()]


def group_rows(points: DataFrame, columns: Sequence[str], k: int, seed: int = 0, max_rounds: int = 100) -> DataFrame:
    """Add ``g`` (group, from 0) and ``distance`` to the mean of the group's rows.

    ``points`` is read once a round, so pass a stored table, without nulls in
    ``columns``. At most the share MOVING of the rows is nearer to another
    group's mean than to its own. No group is empty, and there are ``k`` if
    that many rows differ.
    """
    if points.isEmpty():
        return points.withColumn("g", F.lit(0)).withColumn("distance", F.lit(0.0))
    centres = before = library_centres(points, columns, k, seed)
    for _ in range(max_rounds):
        # Rows by the centres of this round; how many of them stood elsewhere in the round before?
        at = points.select(*columns, nearest(columns, centres)["g"].alias("g"), nearest(columns, before)["g"].alias("was"))
        rows = {r.g: r for r in at.groupBy("g").agg(
            F.count("*").alias("n"), F.count_if(F.col("g") != F.col("was")).alias("moved"),
            *[F.avg(c).alias(c) for c in columns]).collect()}
        moved, total = sum(r.moved for r in rows.values()), sum(r.n for r in rows.values())
        if before is not centres and moved <= MOVING * total:
            # The means of the rows by ``before`` are ``centres``, so those groups and means belong together.
            own = points.withColumn("g", nearest(columns, before)["g"])
            distance = F.expr("sqrt(CASE g {} END)".format(" ".join(
                f"WHEN {g} THEN {squared_distance(columns, c)}" for g, c in enumerate(centres))))
            return own.withColumn("distance", distance)
        means = [tuple(rows[g][c] for c in columns) if g in rows else None for g in range(k)]
        empty = means.count(None)
        if empty:
            # An empty group starts again at one of the rows farthest from their centres.
            far = points.select(*columns, nearest(columns, centres)["d2"].alias("d2")).distinct().orderBy(
                F.desc("d2"), *columns).limit(empty).collect()
            spare = [tuple(r[c] for c in columns) for r in far if r.d2 > ROUNDING * (1 + sum(r[c] ** 2 for c in columns))]
            if spare or len(rows) < len(centres):
                centres = before = [m for m in means if m] + spare
            else:  # fewer rows differ than groups were asked for
                k = len(centres)
        else:
            before, centres = centres, means
    raise RuntimeError(f"groups still changed after {max_rounds} rounds")
