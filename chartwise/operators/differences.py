"""The rows in which two tables differ, found without comparing equal parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that each table is cut into by a hash of the whole row.
BUCKETS = 1 << 14


def _row_hash(df: DataFrame, seed: int) -> Column:
    # Spark's hash passes over nulls, so where they stand is hashed as well.
    return F.xxhash64(F.lit(seed), *df.columns, *[F.col(c).isNull() for c in df.columns])


def _bucket(df: DataFrame) -> Column:
    return F.pmod(_row_hash(df, 0), F.lit(BUCKETS))


def differing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Distinct rows that the tables hold a different number of times.

    Both have the same columns and need no key; null equals null, and text is
    compared byte for byte. Adds ``source_rows`` and ``loaded_rows``. First
    each bucket's rows are counted and their hashes added up, which takes one
    small row for each bucket. Only rows of buckets in which these digests
    differ are shuffled and compared in full.
    """
    def digests(df: DataFrame) -> DataFrame:
        sums = [F.sum(_row_hash(df, seed).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
        return df.groupBy(_bucket(df).alias("bucket")).agg(F.count("*").alias("rows"), *sums)

    # A bucket appears once if both digests are equal, and else twice, or once with a single table's row.
    both = digests(source).withColumn("side", F.lit(1)).union(digests(copy).withColumn("side", F.lit(2)))
    differing = (both.groupBy("bucket", "rows", "sum_1", "sum_2").agg(F.count("*").alias("sides"))
                 .where("sides = 1").select("bucket").distinct())

    def suspects(df: DataFrame, *counts: Column) -> DataFrame:
        # At most BUCKETS numbers are sent to every task.
        return df.withColumn("_bucket", _bucket(df)).join(
            F.broadcast(differing), F.col("_bucket") == F.col("bucket"), "left_semi").select(*df.columns, *counts)

    one, none = F.lit(1), F.lit(0)
    rows = suspects(source, one.alias("_source"), none.alias("_copy")).union(
        suspects(copy.select(*source.columns), none.alias("_source"), one.alias("_copy")))
    return (rows.groupBy(*source.columns).agg(F.sum("_source").alias("source_rows"), F.sum("_copy").alias("loaded_rows"))
            .where("source_rows != loaded_rows"))
