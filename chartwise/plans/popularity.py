"""Follower-count thresholds and the artists around them.

Popularity is a follower count strictly above the 90th percentile of its
population. Each analysis takes its percentiles over its own population, so
the order of filters and joins below is part of each definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.handles import handle_from_url
from chartwise.operators.ordering import top_k
from chartwise.operators.quantiles import approx_quantiles, exact_quantile_value, exact_quantiles
from chartwise.plans.artists import max_followers, socials_with_known_handle, track_totals
from chartwise.session import materialize
from chartwise.sources.tables import Tables

BAND_PROBS = (0.85, 0.9, 0.95)


def artist_followers(socials: DataFrame) -> DataFrame:
    """Per artist the largest non-null follower_count; all-null artists skipped."""
    return max_followers(socials).where(F.col("follower_count").isNotNull())


def follower_quantiles(spark: SparkSession, base_dir: str, probs=BAND_PROBS) -> DataFrame:
    """Exact interpolated 85th, 90th and 95th percentiles of artist followers."""
    return exact_quantiles(materialize(artist_followers(Tables(spark, base_dir).artist_socials)),
                           "follower_count", probs)


def approx_follower_quantiles(spark: SparkSession, base_dir: str, probs=BAND_PROBS,
                              accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles: each value's rank is within n / accuracy of q * n."""
    return approx_quantiles(artist_followers(Tables(spark, base_dir).artist_socials),
                            "follower_count", probs, accuracy)


def popular_artists(spark: SparkSession, base_dir: str, q: float = 0.9) -> DataFrame:
    """Artists whose follower count is strictly above the exact q-quantile."""
    per_artist = materialize(artist_followers(Tables(spark, base_dir).artist_socials))
    t = exact_quantile_value(per_artist, "follower_count", q)
    return (per_artist.withColumn("threshold", t).where(F.col("follower_count") > F.col("threshold"))
            .select("artist_id", "follower_count", "threshold"))


def band(artists: DataFrame, lo: float = 0.85, mid: float = 0.9, hi: float = 0.95) -> DataFrame:
    """Rows with the lo-quantile <= follower_count <= the hi-quantile, plus p90_whole.

    The three quantiles are exact, computed together in one pass over
    ``artists``; p90_whole is the middle one truncated toward zero.
    """
    artists = materialize(artists)
    qs = exact_quantiles(artists, "follower_count", [lo, mid, hi])
    cuts = qs.agg(F.struct(
        F.max(F.when(F.col("q") == lo, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("q") == mid, F.col("value"))).alias("mid"),
        F.max(F.when(F.col("q") == hi, F.col("value"))).alias("hi"))).scalar()
    c = F.col("_cuts")
    return (artists.withColumn("_cuts", cuts)
            .where(F.col("follower_count").between(c["lo"], c["hi"]))
            .withColumn("p90_whole", c["mid"].cast("long")).drop("_cuts"))


def handled_band(socials: DataFrame, twitter: DataFrame, albums: DataFrame, max_track: int = 500,
                 population_max_tracks: int = 500) -> DataFrame:
    """Artists with a known handle near the popularity threshold.

    Population: artists with a matched handle and at most 500 tracks. The
    band is taken over that population and only then cut to ``max_track``.
    """
    per_artist = max_followers(socials_with_known_handle(socials, twitter))
    population = (per_artist.join(track_totals(albums), "artist_id")
                  .where(F.col("total_tracks") <= population_max_tracks))
    return (band(population).where(F.col("total_tracks") <= max_track)
            .select("artist_id", "follower_count", "total_tracks", "p90_whole"))


def popularity_band(spark: SparkSession, base_dir: str, max_track: int = 500,
                    population_max_tracks: int = 500) -> DataFrame:
    t = Tables(spark, base_dir)
    return handled_band(t.artist_socials, t.twitter, t.albums, max_track, population_max_tracks)


def popularity_band_all(spark: SparkSession, base_dir: str, max_track: int = 200) -> DataFrame:
    """All artists of up to ``max_track`` tracks near the popularity threshold.

    No handle condition; the track cap applies before the percentiles.
    """
    t = Tables(spark, base_dir)
    population = (max_followers(t.artist_socials).join(track_totals(t.albums), "artist_id")
                  .where(F.col("total_tracks") <= max_track))
    return band(population).select("artist_id", "follower_count", "total_tracks", "p90_whole")


def top_artists_by_followers(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The most-followed artists with their catalogue size."""
    t = Tables(spark, base_dir)
    ranked = top_k(artist_followers(t.artist_socials),
                   [F.desc("follower_count"), F.asc("artist_id")], top)
    return (ranked.join(track_totals(t.albums), "artist_id", "left")
            .select("rank", "artist_id", "follower_count", "total_tracks"))


def artist_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per artist: followers, handle, account reach, catalogue, audio.

    Each source is reduced to one row per key first (artist or username);
    the joins then meet unique keys on both sides.
    """
    t = Tables(spark, base_dir)
    per_artist = (t.artist_socials.groupBy("artist_id").agg(
        F.max("follower_count").alias("follower_count"),
        F.min(handle_from_url("twitter")).alias("handle")))
    reach = (t.twitter.where(F.col("username").isNotNull()).groupBy("username")
             .agg(F.max("followers").alias("account_followers")))
    audio = t.tracks.groupBy("artist_id").agg(
        F.count("*").alias("track_rows"),
        *[F.avg(c).alias(c) for c in ("danceability", "energy", "valence", "tempo")])
    # Artists without a handle, a large part, are kept out of the join on it.
    with_handle = per_artist.where(F.col("handle").isNotNull()).join(
        reach, F.col("handle") == F.col("username"), "left").drop("username")
    without = per_artist.where(F.col("handle").isNull()).withColumn("account_followers", F.lit(None).cast("long"))
    return (with_handle.unionByName(without)
            .join(track_totals(t.albums), "artist_id", "left")
            .join(audio, "artist_id", "left")
            .select("artist_id", "follower_count", "handle", "account_followers", "total_tracks",
                    F.coalesce("track_rows", F.lit(0)).cast("long").alias("track_rows"),
                    "danceability", "energy", "valence", "tempo"))
