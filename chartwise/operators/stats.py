"""Whole-table statistics computed in one pass each.

Every operator here is a single aggregation (partial per partition, then a
one-row merge), followed by reshaping the one wide row into long form with
``inline``. None of them shuffles rows by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.operators.quantiles import exact_quantiles_by_column

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def spark_type_name(dt: T.DataType) -> str:
    """SQL name of a type, such as STRING, BIGINT or DOUBLE."""
    return dt.simpleString().upper()


def _value(c: str) -> Column:
    """A numeric column as double with NaN turned into null."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, pairwise complete.

    Each pair is computed over the rows where both values are non-null: the
    ``regr_*`` aggregates skip a row when either argument is null. r is null
    when either column has zero variance over those rows (where a plain
    ``corr`` would divide by zero). Output: col_a, col_b, r, n.

    Every row is expanded into its k(k+1)/2 unordered pairs and the pairs are
    aggregated by pair index: the per-row work equals one wide aggregation,
    but the generated code stays small, and the partial aggregation leaves
    one row per pair and partition before the shuffle.
    """
    cols = list(columns)
    vals = [_value(c) for c in cols]
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), vals[i].alias("a"), vals[j].alias("b"))
                      for i in range(len(cols)) for j in range(i, len(cols))])
    stats = (df.select(F.explode(pairs).alias("p")).select("p.*")
             .groupBy("i", "j").agg(F.regr_count("a", "b").alias("n"), F.regr_sxy("a", "b").alias("sxy"),
                                    F.regr_sxx("a", "b").alias("sxx"), F.regr_syy("a", "b").alias("syy")))
    sxy, sxx, syy = F.col("sxy"), F.col("sxx"), F.col("syy")
    r = F.when(F.col("i") == F.col("j"), F.when(sxx > 0, F.lit(1.0))).otherwise(
        F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)))
    names = F.array(*[F.lit(c) for c in cols])
    name_i, name_j = F.element_at(names, F.col("i") + 1), F.element_at(names, F.col("j") + 1)
    n = F.col("n").cast("long")
    cell = lambda a, b: F.struct(a.alias("col_a"), b.alias("col_b"), r.cast("double").alias("r"), n.alias("n"))
    both = F.when(F.col("i") == F.col("j"), F.array(cell(name_i, name_j))).otherwise(
        F.array(cell(name_i, name_j), cell(name_j, name_i)))
    return stats.select(F.inline(both))


def column_null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: data type, nulls (NaN counts as null) and non-nulls."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"m_{f.name}"))
    wide = df.agg(F.count("*").alias("_rows"), *aggs)
    cells = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                      F.lit(spark_type_name(f.dataType)).alias("data_type"),
                      F.col(f"m_{f.name}").alias("nulls"),
                      (F.col("_rows") - F.col(f"m_{f.name}")).alias("non_nulls"))
             for f in df.schema.fields]
    return wide.select(F.inline(F.array(*cells)))


def describe_numeric(df: DataFrame, columns: Sequence[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column.

    Moments come from one aggregation. Quartiles are exact and computed per
    column with the bracketing method of ``exact_quantiles``, so no column's
    values are ever gathered in one buffer.
    """
    aggs = []
    for c in columns:
        x = _value(c)
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"),
                 F.stddev_samp(x).alias(f"std_{c}"), F.min(x).alias(f"min_{c}"),
                 F.max(x).alias(f"max_{c}")]
    wide = df.agg(*aggs)
    moments = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("count"),
                 F.col(f"mean_{c}").alias("mean"),
                 F.when(F.col(f"n_{c}") >= 2, F.col(f"std_{c}")).alias("std"),
                 F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max"))
        for c in columns])))
    qs = exact_quantiles_by_column(df, columns, probs)
    quart = qs.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(f"p{int(p * 100)}") for p in probs])
    names = [f"p{int(p * 100)}" for p in probs]
    return moments.join(quart, "column_name").select(
        "column_name", "count", "mean", "std", "min", *names, "max")
