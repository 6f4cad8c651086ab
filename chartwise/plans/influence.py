"""What goes with popularity: social presence and audio characteristics.

``social_influence`` correlates artist followers with the metrics of linked
social accounts; ``audio_influence`` correlates followers with an artist's
mean audio features; ``audio_by_popularity`` classes artists as popular or
not for distribution plots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.handles import handle_from_url
from chartwise.operators.bootstrap import correlation_intervals
from chartwise.operators.dedup import best_row_per_key
from chartwise.operators.quantiles import exact_quantile_value
from chartwise.operators.stats import correlation_matrix
from chartwise.plans.accounts import best_accounts
from chartwise.plans.artists import audio_means, max_followers
from chartwise.schemas import ARTIST_AUDIO_MEANS
from chartwise.session import materialize
from chartwise.sources.tables import Tables

SOCIAL_COLUMNS = ("follower_count", "followers", "following", "likes", "tweets", "verified")
ACCOUNT_FIELDS = ("followers", "following", "likes", "tweets", "verified")


def linked_accounts(socials: DataFrame, twitter: DataFrame) -> DataFrame:
    """Best artist snapshot joined to best account snapshot on handle = username.

    Both sides keep their best row per key first (null metrics ranking
    first); only then are rows with a null handle or a null account metric
    dropped, so a key whose best snapshot is null drops out altogether. The
    join is case-sensitive and pairs multiply.
    """
    artists = best_row_per_key(socials.select("artist_id", "follower_count", "twitter"), ["artist_id"], "follower_count")
    artists = (artists.select("artist_id", "follower_count", handle_from_url("twitter").alias("handle"))
               .where(F.col("handle").isNotNull()))
    accounts = best_accounts(twitter).na.drop(subset=["username", *ACCOUNT_FIELDS])
    return artists.join(accounts, artists["handle"] == accounts["username"])


def social_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """6 x 6 pairwise-complete Pearson matrix over linked artist-account rows."""
    t = Tables(spark, base_dir)
    return correlation_matrix(linked_accounts(t.artist_socials, t.twitter), SOCIAL_COLUMNS)


def artist_audio_followers(socials: DataFrame, tracks: DataFrame, columns=ARTIST_AUDIO_MEANS) -> DataFrame:
    """Per-artist mean audio features joined to the artist's largest follower count."""
    return max_followers(socials).join(audio_means(tracks, columns), "artist_id")


def audio_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """12 x 12 pairwise-complete Pearson matrix of followers and mean audio features."""
    t = Tables(spark, base_dir)
    joined = artist_audio_followers(t.artist_socials, t.tracks)
    return correlation_matrix(joined, ("follower_count", *ARTIST_AUDIO_MEANS))


def influence_intervals(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """How certain each correlation with followers is: 95 % intervals for account metrics and mean audio features."""
    t = Tables(spark, base_dir)
    linked = materialize(linked_accounts(t.artist_socials, t.twitter).select("artist_id", "id", *SOCIAL_COLUMNS))
    sound = materialize(artist_audio_followers(t.artist_socials, t.tracks))
    return correlation_intervals(linked, ACCOUNT_FIELDS, "follower_count", F.xxhash64(F.lit(seed), "artist_id", "id")).union(
        correlation_intervals(sound, ARTIST_AUDIO_MEANS, "follower_count", F.xxhash64(F.lit(seed), "artist_id")))


PLOT_COLUMNS = ("danceability", "energy", "loudness", "tempo")


def classed_artists(socials: DataFrame, tracks: DataFrame, q: float = 0.9) -> DataFrame:
    """Artists with followers and four mean audio features, classed against p90.

    The threshold is the exact q-quantile over the joined rows, truncated
    toward zero; a null follower count has a null class.
    """
    joined = materialize(artist_audio_followers(socials, tracks, PLOT_COLUMNS))
    t = F.col("_t")
    cls = (F.when(F.col("follower_count") > t, F.lit("popular"))
           .when(F.col("follower_count") <= t, F.lit("not popular")))
    joined = joined.withColumn("_t", exact_quantile_value(joined, "follower_count", q).cast("long"))
    return joined.select("artist_id", "follower_count", *PLOT_COLUMNS, cls.alias("popularity_class"))


def audio_by_popularity(spark: SparkSession, base_dir: str, q: float = 0.9) -> DataFrame:
    t = Tables(spark, base_dir)
    return classed_artists(t.artist_socials, t.tracks, q)


def verified_follower_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist followers of linked accounts, verified against not verified.

    Over the linked rows of ``social_influence``: per value of verified, the
    linked rows, their mean artist follower count, and exact quartiles of it.
    Each verification value becomes its own column, so the quartiles of both
    groups come from one pass of the exact quantile method.
    """
    from chartwise.operators.quantiles import exact_quantiles_by_column

    t = Tables(spark, base_dir)
    linked = materialize(linked_accounts(t.artist_socials, t.twitter).select("follower_count", "verified"))
    counts = linked.groupBy("verified").agg(F.count("*").alias("rows"),
                                           F.avg("follower_count").alias("mean_followers"))
    by_value = linked.select(*[F.when(F.col("verified") == v, F.col("follower_count")).alias(f"v{v}")
                               for v in (0, 1)])
    qs = (exact_quantiles_by_column(by_value, ["v0", "v1"], [0.25, 0.5, 0.75])
          .groupBy("column_name")
          .agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
                 for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
          .select(F.substring("column_name", 2, 1).cast("int").alias("verified"), "p25", "p50", "p75"))
    return (counts.join(qs, "verified", "left")
            .select("verified", "rows", "mean_followers", "p25", "p50", "p75"))


def catalog_size_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r between catalogue size and followers over the catalogue rows."""
    from chartwise.plans.catalog import catalog_rows

    t = Tables(spark, base_dir)
    rows = catalog_rows(t.artist_socials, t.twitter, t.albums, t.tracks)
    return correlation_matrix(rows, ("total_tracks", "follower_count"))
