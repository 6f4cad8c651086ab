"""The lookups that the next collection run has to make."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.payloads import album_tracks
from chartwise.operators.ordering import row_range
from chartwise.plans.collection import missing_features, qualifying_albums
from chartwise.sources.tables import Tables

ALBUMS_PER_REQUEST = 20
TRACKS_PER_REQUEST = 50


def in_requests(ids: DataFrame, column: str, order: Sequence[Column], size: int, kind: str) -> DataFrame:
    """Ids in ``order`` cut into requests of ``size``; only the last may be smaller."""
    place = F.col("position")
    return (row_range(ids, order, 0, None).groupBy((F.floor(place / size) + 1).alias("request_no"))
            .agg(F.array_sort(F.collect_list(F.struct("position", F.col(column).alias("id")))).alias("rows"))
            .select(F.lit(kind).alias("kind"), "request_no", F.col("rows.id").alias("ids")))


def collection_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album and audio-feature requests that fetch everything still missing.

    Albums: qualifying ones with fewer known tracks, stored or fetched, than
    they should have, newest and largest first. Features: tracks that were
    fetched, never stored, and have no features yet, by id.
    """
    t = Tables(spark, base_dir)
    known = (t.tracks.select("album_id", "track_id").union(album_tracks(t.album_payloads).select("album_id", "track_id"))
             .where("track_id is not null").distinct().groupBy("album_id").agg(F.count("*").alias("known")))
    albums = (qualifying_albums(t.albums).join(known, "album_id", "left")
              .where(F.coalesce("known", F.lit(0)) < F.col("track_count")))
    tracks = (missing_features(t.album_payloads, t.feature_payloads).where("track_id is not null")
              .join(t.tracks.select("track_id", "album_id"), ["track_id", "album_id"], "left_anti")
              .select("track_id").distinct())
    newest = [F.desc("year"), F.desc("track_count"), F.asc("album_id")]
    return in_requests(albums, "album_id", newest, ALBUMS_PER_REQUEST, "albums").union(
        in_requests(tracks, "track_id", [F.asc("track_id")], TRACKS_PER_REQUEST, "features"))
