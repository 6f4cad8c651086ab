"""Track collection: choose albums, parse responses, attach features, store.

The collection job looks albums up in the music service in batches of 20 and
their tracks' audio features in batches of 50, then appends the new tracks
to the stored track table and removes repeated keys. Here the raw responses
are tables (``album_payloads``, ``feature_payloads``); everything after the
fetch is a Spark job:

* ``select_albums``: which albums the next run should fetch;
* ``flatten_album_payloads`` and ``parse_feature_payloads``: responses to rows;
* ``quarantine_bad_payloads``: responses that cannot be read, to fetch again;
* ``tracks_missing_features``: tracks lost because no features came back;
* ``collection_batch_report``: fetches, retries and failures per batch;
* ``ingest_tracks`` and ``dedupe_tracks_table``: the stored table after a run.

Spark takes the rows parsed from responses for far smaller than they are and
would send them whole to every task, so joins with them ask for a merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.functions.payloads import album_ids, album_tracks, is_readable, track_features
from chartwise.operators.dedup import any_row_per_key
from chartwise.operators.ordering import top_k
from chartwise.schemas import TRACK_KEY, TRACKS
from chartwise.session import materialize, work_dir
from chartwise.sources.store import VersionedTable
from chartwise.sources.tables import Tables, table_path

TRACK_COLUMNS = [f.name for f in TRACKS.fields]


def qualifying_albums(albums: DataFrame, max_tracks: int = 23, before_year: int = 2020) -> DataFrame:
    """Short albums released before ``before_year``: album_id, year, track_count (the largest of each)."""
    return (albums.where((F.col("track_count") < max_tracks) & (F.col("year") < before_year))
            .groupBy("album_id")
            .agg(F.max("year").alias("year"), F.max("track_count").alias("track_count")))


def select_albums(spark: SparkSession, base_dir: str, max_tracks: int = 23,
                  before_year: int = 2020, limit: int = 200_000) -> DataFrame:
    """The albums to fetch next: short albums released before ``before_year``,
    newest first, then largest, then by id; at most ``limit``.

    Filters apply before grouping by album_id; the year and track count of a
    group are their maxima. Albums are first counted for each year and track
    count; only those down to the cell where the limit falls are ranked, each
    cell by itself, so nothing is sorted as a whole.
    """
    groups = materialize(qualifying_albums(Tables(spark, base_dir).albums, max_tracks, before_year))
    # One row for each year and track count below the cap: small whatever the albums.
    before = Window.orderBy(F.desc("year"), F.desc("track_count")).rowsBetween(Window.unboundedPreceding, -1)
    cells = groups.groupBy("year", "track_count").agg(F.count("*").alias("n")).select(
        "year", "track_count", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")).where(F.col("earlier") < limit)
    rank = F.col("earlier") + F.row_number().over(Window.partitionBy("year", "track_count").orderBy("album_id"))
    return (groups.join(F.broadcast(cells), ["year", "track_count"]).withColumn("rank", rank.cast("int"))
            .where(F.col("rank") <= limit).select("rank", "album_id", "year", "track_count"))


def flatten_album_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat row per track of every album in readable album responses."""
    return album_tracks(Tables(spark, base_dir).album_payloads)


def parse_feature_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per track with its audio features from readable feature responses."""
    return track_features(Tables(spark, base_dir).feature_payloads)


def bad_payloads(album_payloads: DataFrame, feature_payloads: DataFrame) -> DataFrame:
    """Response rows that are not valid JSON with the expected top-level array."""
    def bad(df: DataFrame, name: str, key: str, chunk) -> DataFrame:
        return df.where(~is_readable("payload", key)).select(
            F.lit(name).alias("source_table"), "batch_id", chunk.alias("chunk_no"), "fetched_at",
            F.char_length("payload").alias("payload_chars"))

    return bad(album_payloads, "album_payloads", "albums", F.lit(None).cast("int")).unionByName(
        bad(feature_payloads, "feature_payloads", "audio_features", F.col("chunk_no")))


def quarantine_bad_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bad_payloads(t.album_payloads, t.feature_payloads)


def missing_features(album_payloads: DataFrame, feature_payloads: DataFrame) -> DataFrame:
    """Fetched (track_id, album_id) pairs whose track has no feature element."""
    tracks = album_tracks(album_payloads)
    ids = track_features(feature_payloads).select("track_id").where(F.col("track_id").isNotNull()).distinct()
    return (tracks.join(ids.hint("merge"), "track_id", "left_anti")
            .groupBy("track_id", "album_id")
            .agg(F.min("batch_id").alias("first_batch_id"), F.count("*").alias("fetches")))


def tracks_missing_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return missing_features(t.album_payloads, t.feature_payloads)


def batch_report(album_payloads: DataFrame, feature_payloads: DataFrame) -> DataFrame:
    """Per batch: album and feature fetches, unreadable ones, chunks, fetch times."""
    rows = album_payloads.select(
        "batch_id", F.lit(True).alias("is_album"), F.lit(None).cast("int").alias("chunk_no"),
        (~is_readable("payload", "albums")).alias("bad"), "fetched_at",
    ).unionByName(feature_payloads.select(
        "batch_id", F.lit(False).alias("is_album"), "chunk_no",
        (~is_readable("payload", "audio_features")).alias("bad"), "fetched_at"))
    return rows.groupBy("batch_id").agg(
        F.count_if(F.col("is_album")).alias("album_rows"),
        F.count_if(F.col("is_album") & F.col("bad")).alias("bad_album_rows"),
        F.count_if(~F.col("is_album")).alias("feature_rows"),
        F.count_if(~F.col("is_album") & F.col("bad")).alias("bad_feature_rows"),
        F.count_distinct("chunk_no").alias("feature_chunks"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))


def collection_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batch_report(t.album_payloads, t.feature_payloads)


def new_tracks(album_payloads: DataFrame, feature_payloads: DataFrame) -> DataFrame:
    """Flattened tracks with their audio features, one row per track key.

    Feature elements repeated across fetches are equal, so features are first
    reduced to one row per track_id; a track without features is dropped by
    the inner join.
    """
    feats = track_features(feature_payloads).drop("batch_id", "chunk_no", "fetched_at")
    feats = any_row_per_key(feats.where(F.col("track_id").isNotNull()), ["track_id"])
    joined = album_tracks(album_payloads).drop("batch_id", "fetched_at").join(feats.hint("merge"), "track_id")
    return any_row_per_key(joined.select(*TRACK_COLUMNS), list(TRACK_KEY))


def merge_new_tracks(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored table with new keys appended and one row per key.

    Stored rows win over new rows of the same key, and a stored table that
    is already unique comes back unchanged, so running a merge again on the
    same inputs changes nothing. Null artist ids match each other. Stored and
    new rows meet in one aggregation, so the stored table is shuffled once.
    """
    others = [c for c in TRACK_COLUMNS if c not in TRACK_KEY]
    both = stored.select(*TRACK_COLUMNS, F.lit(0).alias("_new")).unionByName(
        new.select(*TRACK_COLUMNS, F.lit(1).alias("_new")))
    first = both.groupBy(*TRACK_KEY).agg(F.min(F.struct("_new", *others)).alias("_row"))
    return first.select(*TRACK_KEY, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*TRACK_COLUMNS)


def track_store(spark: SparkSession, base_dir: str, store_dir: str | None) -> VersionedTable:
    """The stored track table, seeded by ``<base_dir>/tracks.parquet``."""
    root = store_dir or f"{work_dir(spark, 'tracks')}/tracks"
    return VersionedTable(spark, root, TRACKS, seed=table_path(base_dir, "tracks"))


def ingest_tracks(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the collection job once and return the stored track table after it.

    Steps: unreadable response rows are written to ``<store>/quarantine`` with
    their batch and fetch time; new tracks are merged into the stored table,
    which is written as its next complete version. A rerun on the same inputs
    adds nothing; a stop before the new version completes leaves the old one.
    """
    t = Tables(spark, base_dir)
    store = track_store(spark, base_dir, store_dir)
    bad_payloads(t.album_payloads, t.feature_payloads).write.mode("overwrite").parquet(
        f"{store.root}_quarantine")
    merged = merge_new_tracks(store.read(), new_tracks(t.album_payloads, t.feature_payloads))
    store.write_next(merged)
    return store.read()


def collection_backlog(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Qualifying albums with fewer stored tracks than they should have, after a collection run.

    ``fetched`` tells whether some readable response held the album, so that
    albums never asked for stand apart from those that came back incomplete.
    """
    t = Tables(spark, base_dir)
    stored = (ingest_tracks(spark, base_dir, store_dir).select("album_id", "track_id").distinct()
              .groupBy("album_id").agg(F.count("track_id").alias("stored_tracks")))
    fetched = album_ids(t.album_payloads).withColumn("fetched", F.lit(True)).hint("merge")
    held = F.coalesce("stored_tracks", F.lit(0))
    return (qualifying_albums(t.albums).join(stored, "album_id", "left").join(fetched, "album_id", "left")
            .where(held < F.col("track_count"))
            .select("album_id", "year", F.col("track_count").cast("int").alias("expected_tracks"),
                    held.alias("stored_tracks"), (F.col("track_count") - held).alias("missing_tracks"),
                    F.coalesce("fetched", F.lit(False)).alias("fetched")))


def dedupe_tracks_table(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep one row per (track_id, album_id, artist_id) of the stored track table.

    The result is written as the next version of the table (a staging copy
    that becomes current only when complete); the old version stays in place.
    """
    store = track_store(spark, base_dir, store_dir)
    store.write_next(any_row_per_key(store.read().select(*TRACK_COLUMNS), list(TRACK_KEY)))
    return store.read()


def export_tracks_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the track table as JSON lines and read it back with the track schema."""
    out_dir = out_dir or f"{work_dir(spark, 'export_tracks_json')}/tracks_json"
    Tables(spark, base_dir).tracks.write.mode("overwrite").json(out_dir)
    return spark.read.schema(TRACKS).json(out_dir)


def albums_row_range(spark: SparkSession, base_dir: str, first: int = 1000, last: int = 1999) -> DataFrame:
    """Rows ``first`` to ``last`` of the album table in a stable total order.

    Each partition keeps its first ``last + 1`` rows and only those are merged,
    so this is for ranges near the start; to load a whole table in chunks,
    number it once with ``row_range``.
    """
    albums = Tables(spark, base_dir).albums
    order = [F.asc_nulls_first(c) for c in ("album_id", "artist_id", "year", "track_count", "name")]
    ranked = top_k(albums, order, last + 1).withColumn("position", F.col("rank").cast("long") - 1)
    return ranked.where(F.col("position") >= first).select(
        "position", "album_id", "artist_id", "name", "year", "track_count")
