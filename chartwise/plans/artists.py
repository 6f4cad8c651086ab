"""Per-artist building blocks shared by the popularity analyses.

Every block reduces a table to one row per artist (or per pair) *before* any
join, so joins only ever meet one row per key on each side: a compilation
artist that owns a tenth of all tracks is one row after its partial
aggregation, never a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.functions.handles import handle_from_url


def with_handle(socials: DataFrame, name: str = "username") -> DataFrame:
    """artist_socials rows with the handle taken from their profile URL."""
    return socials.withColumn(name, handle_from_url("twitter"))


def socials_with_known_handle(socials: DataFrame, twitter: DataFrame) -> DataFrame:
    """artist_socials rows whose handle equals some non-null account username.

    A left semi join: each snapshot is kept at most once however many account
    snapshots share its handle. Case-sensitive.
    """
    users = twitter.select("username").where(F.col("username").isNotNull()).distinct()
    return (with_handle(socials, "_handle")
            .join(users, F.col("_handle") == users["username"], "left_semi")
            .drop("_handle"))


def max_followers(socials: DataFrame, *extra_max: str) -> DataFrame:
    """Per artist_id the largest follower_count (and largest of ``extra_max``)."""
    return socials.groupBy("artist_id").agg(
        F.max("follower_count").alias("follower_count"),
        *[F.max(c).alias(c) for c in extra_max])


def track_totals(albums: DataFrame) -> DataFrame:
    """Per artist_id the sum of non-null track_count over all album rows.

    Repeated album rows count again. A hash aggregation with a map-side
    partial sum.
    """
    return albums.groupBy("artist_id").agg(F.sum("track_count").cast("long").alias("total_tracks"))


def name_pairs(tracks: DataFrame) -> DataFrame:
    """Distinct (artist_id, artist_name) pairs of the track table."""
    return tracks.select("artist_id", "artist_name").distinct()


def commonest_name(tracks: DataFrame) -> DataFrame:
    """One (artist_id, artist_name) row per artist: its commonest spelling.

    The spelling on the most track rows wins; a known name beats a null one,
    and among equally common names the alphabetically first is kept. Rows are
    counted per (artist, spelling) with a map-side partial count before the
    per-artist pick, so an artist with millions of tracks is a few rows by then.
    """
    spellings = tracks.groupBy("artist_id", "artist_name").agg(F.count("*").alias("rows"))
    rank = F.struct(F.col("artist_name").isNull().alias("unknown"), (-F.col("rows")).alias("fewer"),
                    F.col("artist_name").alias("name"))
    return spellings.groupBy("artist_id").agg(F.min_by("artist_name", rank).alias("artist_name"))


def audio_means(tracks: DataFrame, columns) -> DataFrame:
    """Per artist_id the unweighted mean of each column over non-null values."""
    return tracks.groupBy("artist_id").agg(*[F.avg(c).alias(c) for c in columns])
