"""Equal shards that each hold the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked; the rank
divided by the source's size is the row's place in (0, 1). Sorted by that
place, every stretch of the corpus holds each source in its overall share, so
cutting the sorted rows into equal parts gives shards with the same mixture.

Ranks come from row numbers inside hash ranges plus the counts of the ranges
before, so no source, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
SEED = 17
#: Ranges that a source, and the whole corpus, is sorted in: 2 ** RANGE_BITS.
RANGE_BITS = 12


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Shard and slot of every row: columns ``row`` (the input row), ``shard``, ``slot``.

    ``docs`` needs ``doc_id`` and ``source``; null sources count as one source.
    Shards differ by at most one row, and slots run from 0 without a gap.
    Repeated rows are dealt out like any others; an empty table stays empty.
    """
    rows = docs.select(F.struct("*").alias("row"), F.struct(docs["source"]).alias("stratum"),
                       F.xxhash64(F.lit(seed), docs["doc_id"]).alias("dice"))
    rows = rows.withColumn("range", F.shiftrightunsigned("dice", 64 - RANGE_BITS))
    before = Window.partitionBy("stratum").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("stratum", "range").agg(F.count("*").alias("n")).select(
        "stratum", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.sum("n").over(Window.partitionBy("stratum")).alias("size"))
    rank = F.row_number().over(Window.partitionBy("stratum", "range").orderBy("dice", F.xxhash64("row"))) + F.col("earlier")
    placed = rows.join(ranges, ["stratum", "range"]).select(
        "row", "stratum", "dice", ((rank - 0.5) / F.col("size")).alias("place"))

    # At most 2 ** RANGE_BITS stretches: their counts fit one task and a broadcast.
    placed = placed.withColumn("stretch", F.floor(F.col("place") * (1 << RANGE_BITS)))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy("stretch").agg(F.count("*").alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"),
        F.sum("n").over(Window.partitionBy()).alias("total"))
    in_order = Window.partitionBy("stretch").orderBy("place", "stratum", "dice", F.xxhash64("row"))
    position = F.row_number().over(in_order) - 1 + F.col("earlier")
    shard = F.floor(F.col("position") * shards / F.col("total"))
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    return placed.join(F.broadcast(stretches), "stretch").withColumn("position", position) \
        .withColumn("shard", shard.cast("int")) \
        .select("row", "shard", (F.col("position") - first).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write whole rows as Parquet, one folder for each shard, in slot order within a file."""
    rows = assign_shards(docs, shards, seed)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard, slot, size and text checksum of every row of the documents table."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row.source")
