"""A column profile of a growing table, kept current from one summary for each load.

A summary holds exact counts and Spark's mergeable sketches: distinct values
(HLL), quantiles (KLL) and frequent values. It is some hundred kilobytes a
column however large the load, so adding a load reads only that load, and the
profile of the whole table is the merged summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.session import work_dir
from chartwise.sources.tables import Tables

#: Sketch sizes: standard errors of 0.4 % for distinct values, and rank errors near 0.3 %.
HLL_BITS, KLL_SIZE = 16, 1000
#: Values followed for frequent ones; a count is off by 0.1 % of the rows at most.
FOLLOWED = 5000
#: Share of a column's values from which on a value is frequent.
FREQUENT = 0.0075

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType)
LISTED = (T.StringType, T.BooleanType, T.IntegerType)


def summarize(load: DataFrame) -> DataFrame:
    """One row for each column of a load: its counts and sketches."""
    columns = []
    for f in load.schema.fields:
        c = F.col(f.name)
        text = c.cast("string") if isinstance(f.dataType, LISTED) else F.lit(None).cast("string")
        number = c.cast("double") if isinstance(f.dataType, NUMERIC) else F.lit(None).cast("double")
        columns.append(F.struct(
            F.lit(f.name).alias("column_name"), F.count("*").alias("rows"), F.count_if(c.isNull()).alias("missing"),
            F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), HLL_BITS).alias("distinct"),
            F.call_function("kll_sketch_agg_double", F.when(~F.isnan(number), number), F.lit(KLL_SIZE)).alias("quantiles"),
            F.call_function("approx_top_k_accumulate", text, F.lit(FOLLOWED)).alias("values")))
    return load.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def add_load(load: DataFrame, name: str, summaries: str) -> None:
    """Save the summary of a load under its name; the same load again replaces it and so counts once."""
    summarize(load).coalesce(1).write.mode("overwrite").parquet(f"{summaries}/load={name}")


def merged_profile(spark: SparkSession, summaries: str, schema: T.StructType) -> DataFrame:
    """Profile of all loads saved so far, one row for each column of ``schema``."""
    saved = spark.read.parquet(summaries)
    merged = saved.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).cast("double").alias("distinct_values"),
        F.call_function("kll_merge_agg_double", F.col("quantiles"), F.lit(KLL_SIZE)).alias("quantiles"),
        F.call_function("approx_top_k_combine", F.col("values"), F.lit(FOLLOWED)).alias("values"))
    known = F.col("rows") - F.col("missing")

    def of_kind(kinds) -> Column:
        return F.col("column_name").isin([f.name for f in schema.fields if isinstance(f.dataType, kinds)])

    def quantile(q: float) -> Column:
        return F.when(of_kind(NUMERIC) & (known > 0), F.call_function("kll_sketch_get_quantile_double", F.col("quantiles"), F.lit(q)))

    # At most 1 / FREQUENT values can be frequent; one more may stand for nulls.
    first = F.call_function("approx_top_k_estimate", F.col("values"), F.lit(int(1 / FREQUENT) + 2))
    return (merged.withColumn("first", first).withColumn("known", known)
            .select("column_name", "rows", "missing", "distinct_values", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"),
                    F.when(of_kind(LISTED), F.expr(
                        f"transform(filter(first, v -> v.item IS NOT NULL AND v.count >= {FREQUENT} * known), v -> v.item)")
                    ).alias("frequent")))


def running_track_profile(spark: SparkSession, base_dir: str, summaries: str | None = None, loads: int = 1) -> DataFrame:
    """Profile of the track table after it arrived in ``loads`` loads (rows are dealt out by their hash)."""
    summaries = summaries or work_dir(spark, "running_track_profile")
    tracks = Tables(spark, base_dir).tracks
    for number in range(loads):
        own = tracks if loads == 1 else tracks.where(F.pmod(F.xxhash64(*tracks.columns), F.lit(loads)) == number)
        add_load(own, str(number), summaries)
    return merged_profile(spark, summaries, tracks.schema)
