"""The collection job as a stream: responses arrive, tracks are stored once.

Album responses, feature responses and the starting track table are three file
streams. Tracks meet their features in a stream-to-stream join on the track
id, whichever comes first, and each (track_id, album_id, artist_id) passes
once. Both steps keep their keys in Spark's state store, so a micro-batch
looks up its own keys and never scans what was stored before. The file sink
records which files of which micro-batch count, so a restart neither loses nor
repeats a row.

Features may arrive at any time, so state is kept for good: one entry for each
key. With the RocksDB state store it lies on disk. The number of state
partitions is that of ``spark.sql.shuffle.partitions`` at the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.payloads import accept_repeated_keys, album_tracks, is_readable, track_features
from chartwise.plans.collection import TRACK_COLUMNS
from chartwise.schemas import TRACK_KEY, TRACKS
from chartwise.session import work_dir
from chartwise.streaming.sources import run_to_end, stream_table


def unreadable_responses(albums: DataFrame, features: DataFrame) -> DataFrame:
    """Response rows whose body cannot be read, with their batch and fetch time, to be fetched again."""
    def bad(rows: DataFrame, table: str, key: str, chunk_no) -> DataFrame:
        return rows.where(~is_readable("payload", key)).select(
            F.lit(table).alias("source_table"), "batch_id", chunk_no.alias("chunk_no"), "fetched_at",
            F.char_length("payload").alias("payload_chars"))

    return bad(albums, "album_payloads", "albums", F.lit(None).cast("int")).union(
        bad(features, "feature_payloads", "audio_features", F.col("chunk_no")))


def complete_tracks(stored: DataFrame, albums: DataFrame, features: DataFrame) -> DataFrame:
    """One row per track key: of the stored tracks, or of fetched ones once their features are there."""
    tracks = album_tracks(albums).where(F.col("track_id").isNotNull()).drop("batch_id", "fetched_at")
    found = track_features(features).drop("batch_id", "chunk_no", "fetched_at").withColumnRenamed("track_id", "of_track")
    joined = tracks.join(found, F.col("track_id") == F.col("of_track")).select(*TRACK_COLUMNS)
    return stored.select(*TRACK_COLUMNS).union(joined).dropDuplicates(list(TRACK_KEY))


def stream_ingest_tracks(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming collection job over everything available; return the stored table.

    Writes ``<out_dir>/stored`` and ``<out_dir>/quarantine``. Run again on the
    same folder, it takes up only what arrived since.
    """
    root = out_dir or work_dir(spark, "stream_ingest_tracks")
    accept_repeated_keys(spark)
    tracks, albums, features = (stream_table(spark, base_dir, name, max_files_per_trigger)
                                for name in ("tracks", "album_payloads", "feature_payloads"))

    for name, rows in (("quarantine", unreadable_responses(albums, features)),
                       ("stored", complete_tracks(tracks, albums, features))):
        run_to_end(rows.writeStream.format("parquet").option("path", f"{root}/{name}"), f"{root}/checkpoints/{name}")
    return spark.read.schema(TRACKS).parquet(f"{root}/stored").select(*TRACK_COLUMNS)
