"""The numbers behind distribution plots: histograms, joint grids, densities.

All three operators bin or evaluate per row against a handful of per-column
statistics (minimum, maximum, deviation) and then aggregate with map-side
partial sums. The statistics tables hold one row per column (and class), a
size fixed by the request, so they are broadcast; the rows themselves are
never joined with each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(column_name, x, *extra) for the non-null, non-NaN values of ``columns``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                      for c in columns])
    return (df.select(*extra, F.explode(cells).alias("_c"))
            .select("_c.column_name", "_c.x", *extra)
            .where(F.col("x").isNotNull() & ~F.isnan("x")))


def bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin from 1 to ``bins``; the maximum falls in the last bin,
    and a constant column (lo = hi) puts every value in bin 1."""
    width = (hi - lo) / bins
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column, empty bins included with count 0.

    Output: column_name, bin, lower, upper, count, for columns with values.
    """
    values = _long(df, columns)
    ranges = values.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    binned = (values.join(F.broadcast(ranges), "column_name")
              .select("column_name", bin_of(F.col("x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
              .groupBy("column_name", "bin").agg(F.count("*").alias("count")))
    grid = ranges.select("column_name", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (grid.join(binned, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def pairwise_density(df: DataFrame, columns: Sequence[str], class_col: str, bins: int = 10) -> DataFrame:
    """Joint counts on a bins x bins grid for each ordered pair of distinct columns.

    Each column is binned over its own range across all rows; a pair counts
    the rows where both values are present. One row per occupied
    (col_x, col_y, bin_x, bin_y, class), a null class being its own group.
    """
    cols = list(columns)
    ranges = df.agg(F.struct(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                                        F.max(F.col(c).cast("double")).alias("hi")).alias(c)
                               for c in cols])).scalar()
    r = F.col("_ranges")
    binned = df.select(class_col, *cols, ranges.alias("_ranges")).select(class_col, *[
        F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")),
               bin_of(F.col(c).cast("double"), r[c]["lo"], r[c]["hi"], bins)).alias(f"_b_{c}")
        for c in cols])
    pairs = F.array(*[F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                               F.col(f"_b_{a}").alias("bin_x"), F.col(f"_b_{b}").alias("bin_y"))
                      for a in cols for b in cols if a != b])
    cells = (binned.select(class_col, F.explode(pairs).alias("_p"))
             .select("_p.col_x", "_p.col_y", "_p.bin_x", "_p.bin_y", class_col)
             .where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull()))
    return cells.groupBy("col_x", "col_y", "bin_x", "bin_y", class_col).agg(F.count("*").alias("count"))


def joint_counts(df: DataFrame, columns: Sequence[str], bins: int = 10, slack: float = 0.0) -> DataFrame:
    """Joint counts on a bins x bins grid for each ordered pair of columns, a column with itself too.

    Each column is cut over its own range across all rows; ``slack`` (a part
    of a bin) lifts values that rounding left just below an edge. A pair
    counts the rows where both values are present. Each unordered pair is
    counted once and then mirrored.
    """
    cols = list(columns)
    ranges = df.agg(F.struct(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                                        F.max(F.col(c).cast("double")).alias("hi")).alias(c) for c in cols])).scalar()

    def place(c: str) -> Column:
        x, lo, hi = F.col(c).cast("double"), F.col("_ranges")[c]["lo"], F.col("_ranges")[c]["hi"]
        inside = F.floor(F.try_divide(bins * (x - lo), hi - lo) + slack).cast("int") + 1
        return F.when(x.isNotNull(), F.when(hi == lo, 1).otherwise(F.least(inside, F.lit(bins)))).alias(f"_b_{c}")

    binned = df.select(*cols, ranges.alias("_ranges")).select(*[place(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                               F.col(f"_b_{a}").alias("bin_x"), F.col(f"_b_{b}").alias("bin_y"))
                      for k, a in enumerate(cols) for b in cols[k:]])
    once = (binned.select(F.explode(pairs).alias("_p")).select("_p.*")
            .where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("col_x", "col_y", "bin_x", "bin_y").agg(F.count("*").alias("count")))
    same = F.struct("col_x", "col_y", "bin_x", "bin_y", "count")
    mirrored = F.struct(F.col("col_y").alias("col_x"), F.col("col_x").alias("col_y"),
                        F.col("bin_y").alias("bin_x"), F.col("bin_x").alias("bin_y"), "count")
    return once.select(F.explode(F.when(F.col("col_x") == F.col("col_y"), F.array(same)).otherwise(
        F.array(same, mirrored))).alias("_p")).select("_p.*")


def class_density(df: DataFrame, columns: Sequence[str], class_col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each column per non-null class on a fixed grid.

    Bandwidth h = s * n^(-1/5) (Scott's rule with the sample deviation s);
    the grid runs from min - 3h to max + 3h in ``points`` equal steps. A class
    with fewer than two values or no spread gets no rows. Each value
    contributes to the grid points within its reach (see below), so the work
    is linear in the rows, and the partial sums per (column, class, point)
    are combined before the shuffle.

    ``class_col`` is a label with few values (popular or not, say): the
    statistics, one row per (column, class), are broadcast to the values.
    """
    values = _long(df.where(F.col(class_col).isNotNull()), columns, [class_col])
    stats = (values.groupBy("column_name", class_col)
             .agg(F.count("*").alias("n"), F.stddev_samp("x").alias("s"),
                  F.min("x").alias("lo"), F.max("x").alias("hi"))
             .where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2))))
    start = F.col("lo") - 3 * F.col("h")
    step = (F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)
    norm = 1.0 / math.sqrt(2 * math.pi)
    # A grid point more than 40 bandwidths from a value gets exp(-800) from
    # it, which is exactly 0.0 in double precision, so each value is paired
    # only with the grid points within that reach: the sums are unchanged and
    # the work per value no longer grows with the number of points.
    reach = 40 * F.col("h")
    first = F.greatest(F.lit(1), (F.ceil((F.col("x") - reach - F.col("a")) / F.col("step")) + 1).cast("int"))
    last = F.least(F.lit(points), (F.floor((F.col("x") + reach - F.col("a")) / F.col("step")) + 1).cast("int"))
    near = (values.join(F.broadcast(stats), ["column_name", class_col])
            .select("column_name", class_col, "x", "h", "n", start.alias("a"), step.alias("step")))
    grid = near.select("column_name", class_col, "x", "h", "n", "a", "step",
                       F.explode(F.sequence(first, F.greatest(first, last))).alias("point")
                       ).where(F.col("point") <= last)
    gx = F.col("a") + (F.col("point") - 1) * F.col("step")
    z = (gx - F.col("x")) / F.col("h")
    kernel = F.exp(-(z * z) / 2) * norm / F.col("h")
    sums = grid.groupBy("column_name", class_col, "point").agg(F.sum(kernel).alias("s"))
    # Every grid point gets a row, also one that no value reaches.
    all_points = stats.select("column_name", class_col, "n", start.alias("a"), step.alias("step"),
                              F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    return (all_points.join(sums, ["column_name", class_col, "point"], "left")
            .select("column_name", class_col, "point", gx.alias("x"),
                    (F.coalesce(F.col("s"), F.lit(0.0)) / F.col("n")).alias("density")))
