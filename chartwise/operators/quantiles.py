"""Exact and approximate quantiles.

``exact_quantiles`` returns the linearly interpolated quantile (the value at
position q(n-1) of the ascending values, interpolated between neighbours) for
any number of rows, without holding every value in one buffer:

1. One aggregation finds n and, for each q, approximate quantiles at q - d and
   q + d from Spark's mergeable quantile sketch (``percentile_approx``), whose
   rank error is at most n / accuracy. With d three times that error the two
   cut points bracket the ranks the exact answer needs.
2. A second pass tags each row, per q, as below the bracket (counted only) or
   inside it (kept by value), and counts rows per (q, value) with a map-side
   partial aggregation. A value repeated on a third of all rows is one group.
3. The bracket is cut into SLICES equal parts. Their counts, a fixed number for
   each q, tell which part holds the needed ranks, and only the values of that
   part are ranked by a window.

So no task gathers a bracket, which holds about 6n / accuracy rows. If the sketch ever misses its bound the query raises an error rather
than returning a wrong value. ``percentile_buffer`` is the one-pass
alternative for populations whose distinct values fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 20_000
SLICES = 4096


def _values(df: DataFrame, column: str) -> DataFrame:
    x = F.col(column).cast("double")
    return df.select(x.alias("x")).where(x.isNotNull() & ~F.isnan(x))


def _slice(v: Column, lo: Column, hi: Column) -> Column:
    """Part of the bracket that a value lies in; -1 below the bracket."""
    return F.when(v < lo, -1).when(hi > lo, F.floor((v - lo) / (hi - lo) * SLICES)).otherwise(0).alias("slice")


def _near_ranks(counts: DataFrame, keys: list[str], r0: Column, r1: Column) -> DataFrame:
    """The values counted in ``counts`` (keys, slice, v, c, n) around ranks r0 and r1, with their own ranks.

    ``start`` and ``end`` are the ranks of a value's first row and behind its last.
    """
    ahead = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (counts.groupBy(*keys, "slice").agg(F.sum("c").alias("in_slice"), F.max("n").alias("n"))
              .withColumn("slice_end", F.sum("in_slice").over(ahead))
              .withColumn("earlier", F.col("slice_end") - F.col("in_slice"))
              .where((F.col("earlier") <= r1) & (F.col("slice_end") > r0) & (F.col("slice") >= 0))
              .select(*keys, "slice", "earlier"))
    inside = Window.partitionBy(*keys, "slice").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most two slices for each key are left.
    return (counts.join(F.broadcast(slices), [*keys, "slice"])
            .withColumn("end", F.col("earlier") + F.sum("c").over(inside))
            .withColumn("start", F.col("end") - F.col("c")))


def exact_quantiles_by_column(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                              accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact interpolated quantiles of several columns in two passes.

    One row per (column, q): ``column_name``, ``q``, ``value``, ``n``. The
    columns are unpivoted to (column_name, x); the per-column cut points form
    a table with one row per column, small by construction, which is broadcast
    to the scan so the large side is never shuffled for the join.
    """
    probs = [float(q) for q in probs]
    cols = list(columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("g"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("t")).select("t.g", "t.x").where(F.col("x").isNotNull() & ~F.isnan("x"))

    margin = 3.0 / accuracy
    cut_probs: list[float] = []
    for q in probs:
        cut_probs += [max(q - margin, 0.0), min(q + margin, 1.0)]
    stats = long.groupBy("g").agg(F.count("*").alias("n"), F.min("x").alias("lo_all"),
                                  F.max("x").alias("hi_all"),
                                  F.percentile_approx("x", cut_probs, accuracy).alias("cuts"))
    # The sketch's rank error, at most n / accuracy, covers the rounding of
    # ranks only once n reaches the accuracy; below that the bracket is the
    # whole range, which then holds fewer than ``accuracy`` rows.
    sketch_ok = F.col("n") >= accuracy
    per_q = [F.struct(F.lit(i).alias("qi"),
                      F.when(sketch_ok, F.col("cuts")[2 * i]).otherwise(F.col("lo_all")).alias("lo"),
                      F.when(sketch_ok, F.col("cuts")[2 * i + 1]).otherwise(F.col("hi_all")).alias("hi"))
             for i in range(len(probs))]
    brackets = stats.select("g", "n", F.explode(F.array(*per_q)).alias("b")).select(
        "g", "n", "b.qi", "b.lo", "b.hi")

    place = _slice(F.col("x"), F.col("lo"), F.col("hi"))
    tagged = (long.join(F.broadcast(brackets), "g").where(F.col("x") <= F.col("hi"))
              .select("g", "qi", "n", place, F.when(F.col("x") >= F.col("lo"), F.col("x")).alias("v")))
    counts = tagged.groupBy("g", "qi", "slice", "v").agg(F.count("*").alias("c"), F.max("n").alias("n"))

    q_of = F.element_at(F.array(*[F.lit(q) for q in probs]), F.col("qi") + 1)
    pos = q_of * (F.col("n") - 1)
    r0 = F.floor(pos)
    r1 = F.least(r0 + 1, F.col("n") - 1)
    located = _near_ranks(counts, ["g", "qi"], r0, r1)
    hit0 = (F.col("start") <= r0) & (r0 < F.col("end"))
    hit1 = (F.col("start") <= r1) & (r1 < F.col("end"))
    found = (located.groupBy("g", "qi")
             .agg(F.max(F.when(hit0, F.col("v"))).alias("v0"),
                  F.max(F.when(hit1, F.col("v"))).alias("v1")))
    frac = pos - F.floor(pos)
    value = F.when(frac == 0, F.col("v0")).otherwise(F.col("v0") + frac * (F.col("v1") - F.col("v0")))
    checked = F.when(F.col("v0").isNull() | F.col("v1").isNull(),
                     F.raise_error(F.lit("quantile bracket missed; raise the accuracy"))
                     ).otherwise(value)

    # Every (column, q) gets a row, also for a column without values.
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, i) for c in cols for i in range(len(probs))], "g string, qi int")
    with_n = grid.join(F.broadcast(stats.select("g", "n")), "g", "left")
    return (with_n.join(found, ["g", "qi"], "left")
            .select(F.col("g").alias("column_name"), q_of.alias("q"),
                    F.when(F.col("n") > 0, checked)
                    .cast("double").alias("value"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per q: ``q``, ``value`` (interpolated, exact) and ``n``.

    Nulls and NaN are skipped. With no values, ``value`` is null and n is 0.
    The single-column form computes n and the cut points in one scalar
    subquery, attached once as a column, so no join is needed: the plan is
    the sketch aggregation, one counting shuffle, the window over the
    bracket, and a one-row merge.
    """
    probs = [float(q) for q in probs]
    values = _values(df, column)
    margin = 3.0 / accuracy
    cut_probs: list[float] = []
    for q in probs:
        cut_probs += [max(q - margin, 0.0), min(q + margin, 1.0)]
    stats = values.agg(F.struct(
        F.count("*").alias("n"), F.min("x").alias("lo_all"), F.max("x").alias("hi_all"),
        F.percentile_approx("x", cut_probs, accuracy).alias("cuts"))).scalar()
    s = F.col("_s")
    sketch_ok = s["n"] >= accuracy
    per_q = [F.struct(F.lit(i).alias("qi"),
                      F.when(sketch_ok, s["cuts"][2 * i]).otherwise(s["lo_all"]).alias("lo"),
                      F.when(sketch_ok, s["cuts"][2 * i + 1]).otherwise(s["hi_all"]).alias("hi"))
             for i in range(len(probs))]
    tagged = (values.select("x", stats.alias("_s"))
              .select("x", s["n"].alias("n"), F.explode(F.array(*per_q)).alias("b"))
              .where(F.col("x") <= F.col("b.hi"))
              .select(F.col("b.qi").alias("qi"), "n", _slice(F.col("x"), F.col("b.lo"), F.col("b.hi")),
                      F.when(F.col("x") >= F.col("b.lo"), F.col("x")).alias("v")))
    counts = tagged.groupBy("qi", "slice", "v").agg(F.count("*").alias("c"), F.max("n").alias("n"))

    n = F.col("n")
    q_arr = F.array(*[F.lit(q) for q in probs])
    pos = F.element_at(q_arr, F.col("qi") + 1) * (n - 1)
    r0 = F.floor(pos)
    r1 = F.least(r0 + 1, n - 1)
    ranked = _near_ranks(counts, ["qi"], r0, r1)
    hit0 = (F.col("start") <= r0) & (r0 < F.col("end"))
    hit1 = (F.col("start") <= r1) & (r1 < F.col("end"))
    # At most two rows per q survive; one global aggregation gathers them.
    # With no values at all it still gives one row, with n null.
    hits = ranked.where(hit0 | hit1).select("qi", "n", F.when(hit0, F.col("v")).alias("v0"),
                                              F.when(hit1, F.col("v")).alias("v1"))
    found = hits.agg(F.max("n").alias("n"), *[
            F.struct(F.max(F.when(F.col("qi") == i, F.col("v0"))).alias("v0"),
                     F.max(F.when(F.col("qi") == i, F.col("v1"))).alias("v1")).alias(f"q{i}")
            for i in range(len(probs))])
    total = F.coalesce(F.col("n"), stats["n"])
    rows = []
    for i, q in enumerate(probs):
        v0, v1 = F.col(f"q{i}.v0"), F.col(f"q{i}.v1")
        p_i = F.lit(q) * (total - 1)
        frac = p_i - F.floor(p_i)
        value = F.when(frac == 0, v0).otherwise(v0 + frac * (v1 - v0))
        checked = F.when(v0.isNull() | v1.isNull(),
                         F.raise_error(F.lit("quantile bracket missed; raise the accuracy"))).otherwise(value)
        rows.append(F.struct(F.lit(q).alias("q"), F.when(total > 0, checked).cast("double").alias("value"),
                             total.cast("long").alias("n")))
    return found.select(F.inline(F.array(*rows)))


def exact_quantile_value(df: DataFrame, column: str, q: float,
                         accuracy: int = DEFAULT_ACCURACY) -> Column:
    """The exact interpolated q-quantile of ``column`` as a scalar-subquery column."""
    return exact_quantiles(df, column, [q], accuracy).select("value").scalar()


def percentile_buffer(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles in one aggregation that buffers every distinct value.

    Cheaper than ``exact_quantiles`` when the distinct values are few, but its
    final step runs in one task holding all of them.
    """
    x = F.col(column).cast("double")
    agg = df.where(x.isNotNull() & ~F.isnan(x)).agg(
        F.count(x).alias("n"), F.percentile(x, list(probs)).alias("v"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"),
                                            F.col("v").alias("value"))), "n")


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from the mergeable sketch; each value is an input value.

    The rank of each returned value is within n / accuracy of q * n. The
    sketch is built per partition and merged, so memory does not grow with n.
    """
    x = F.col(column).cast("double")
    agg = df.where(x.isNotNull() & ~F.isnan(x)).agg(
        F.count(x).alias("n"), F.percentile_approx(x, list(probs), accuracy).alias("v"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"),
                                            F.col("v").alias("value"))), "n")
