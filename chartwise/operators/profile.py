"""Column profiles: missing, distinct, commonest value, moments and median."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.operators.quantiles import exact_quantiles_by_column
from chartwise.operators.stats import numeric_columns, spark_type_name


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``.

    All columns: data_type, missing, distinct_values, commonest (most frequent
    non-null value as text, ties to the smallest in binary order) and
    commonest_count. Numeric columns also: zeros, mean, std (sample), min,
    p50 (exact, interpolated), max, skewness (adjusted Fisher-Pearson) and
    kurtosis (bias-corrected excess); null for text columns.

    Value frequencies come from one shuffle of (column, value) pairs with
    map-side counting, so a value repeated on many rows is combined early.
    """
    fields = df.schema.fields
    nums = numeric_columns(df)
    missing = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields])
    missing_long = missing.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing")) for f in fields])))

    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"))
                      for f in fields])
    freq = (df.select(F.explode(cells).alias("_c")).select("_c.column_name", "_c.v")
            .where(F.col("v").isNotNull())
            .groupBy("column_name", "v").agg(F.count("*").alias("c")))
    top = freq.groupBy("column_name").agg(
        F.count("*").alias("distinct_values"),
        F.min_by("v", F.struct(-F.col("c"), F.col("v"))).alias("commonest"),
        F.max("c").alias("commonest_count"))

    moments = None
    if nums:
        aggs = []
        for c in nums:
            x = F.col(c).cast("double")
            aggs += [F.count_if(x == 0).alias(f"z_{c}"), F.count(x).alias(f"n_{c}"),
                     F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"std_{c}"),
                     F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}"),
                     F.skewness(x).alias(f"sk_{c}"), F.kurtosis(x).alias(f"ku_{c}")]
        wide = df.agg(*aggs)
        rows = []
        for c in nums:
            n = F.col(f"n_{c}").cast("double")
            # Spark gives NaN for a column without spread; report that as null.
            g1 = F.when(~F.isnan(F.col(f"sk_{c}")), F.col(f"sk_{c}"))
            g2 = F.when(~F.isnan(F.col(f"ku_{c}")), F.col(f"ku_{c}"))
            skew = F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))
            kurt = F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
            rows.append(F.struct(
                F.lit(c).alias("column_name"), F.col(f"z_{c}").alias("zeros"),
                F.col(f"mean_{c}").alias("mean"), F.col(f"std_{c}").alias("std"),
                F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max"),
                skew.alias("skewness"), kurt.alias("kurtosis")))
        medians = exact_quantiles_by_column(df, nums, [0.5]).select("column_name", F.col("value").alias("p50"))
        moments = wide.select(F.inline(F.array(*rows))).join(medians, "column_name")

    types = df.sparkSession.createDataFrame(
        [(f.name, spark_type_name(f.dataType), i) for i, f in enumerate(fields)],
        "column_name string, data_type string, _pos int")
    out = (types.join(missing_long, "column_name").join(top, "column_name", "left"))
    if moments is not None:
        out = out.join(moments, "column_name", "left")
    else:
        for c in ("zeros", "mean", "std", "min", "max", "skewness", "kurtosis", "p50"):
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.orderBy("_pos").select(
        "column_name", "data_type", "missing",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "commonest", "commonest_count", F.col("zeros").cast("long").alias("zeros"),
        "mean", "std", "min", "p50", "max", "skewness", "kurtosis")
