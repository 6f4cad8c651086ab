"""Running counts and maxima kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.session import work_dir
from chartwise.sources.store import VersionedTable, is_complete, list_names
from chartwise.streaming.sources import run_to_end, stream_table

YEAR_COUNTS = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("rows", T.LongType())])
BEST_FOLLOWERS = T.StructType([T.StructField("artist_id", T.StringType()),
                               T.StructField("follower_count", T.LongType()),
                               T.StructField("snapshots", T.LongType())])
CHANGES = T.StructType([*BEST_FOLLOWERS.fields, T.StructField("epoch", T.LongType())])


def stream_album_year_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Album rows per year, counted as album rows stream in.

    A streaming aggregation keeps the counts in the state store; each
    micro-batch writes the complete counts as a version numbered by the
    micro-batch, so the latest version is the running result.
    """
    out_dir = out_dir or work_dir(spark, "stream_album_year_counts")
    table = VersionedTable(spark, f"{out_dir}/counts", YEAR_COUNTS)
    counts = stream_table(spark, base_dir, "albums", max_files_per_trigger).groupBy("year").agg(F.count("*").alias("rows"))

    def publish(batch: DataFrame, epoch: int) -> None:
        table.write_version(epoch + 1, batch.select("year", "rows"))

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out_dir}/checkpoint")
    return table.read()


def complete_parts(spark: SparkSession, folder: str) -> list[str]:
    """The ``part=...`` folders under ``folder`` that Spark's committer finished."""
    names = sorted(n for n in list_names(spark, folder) if n.startswith("part="))
    return [f"{folder}/{n}" for n in names if is_complete(spark, f"{folder}/{n}")]


def latest_per_key(changes: DataFrame, key: str, order: str = "epoch") -> DataFrame:
    """Each key's row from its latest change; null keys form one group.

    A ``max_by`` aggregation, combined map-side, so a key changed in every
    micro-batch costs one partial row per partition, not a sorted group.
    """
    others = [c for c in changes.columns if c not in (key, order)]
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def stream_best_followers(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each artist's largest follower count and snapshot count, kept current as snapshots stream in.

    The streaming aggregation holds every artist's running totals in the
    state store and, in update mode, emits per micro-batch only the artists
    that micro-batch touched, with their new totals. Each micro-batch writes
    those rows, tagged with its id, to its own folder ``changes/part=N``, so
    its work follows the size of the micro-batch rather than of the table,
    and a replayed micro-batch rewrites the same rows. The current table is
    each artist's row from its latest change.
    """
    out_dir = out_dir or work_dir(spark, "stream_best_followers")
    changes_dir = f"{out_dir}/changes"
    totals = stream_table(spark, base_dir, "artist_socials", max_files_per_trigger).groupBy("artist_id").agg(
        F.max("follower_count").alias("follower_count"), F.count("*").alias("snapshots"))

    def publish(batch: DataFrame, epoch: int) -> None:
        (batch.select("artist_id", "follower_count", "snapshots", F.lit(epoch).cast("long").alias("epoch"))
         .write.mode("overwrite").parquet(f"{changes_dir}/part=e{epoch:09d}"))

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/checkpoint")
    parts = complete_parts(spark, changes_dir)
    if not parts:
        return spark.createDataFrame([], BEST_FOLLOWERS)
    changes = spark.read.schema(CHANGES).parquet(*parts)
    return latest_per_key(changes, "artist_id").select(*BEST_FOLLOWERS.fieldNames())
