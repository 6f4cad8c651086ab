"""What goes with popularity, measured by ranks: accounts, catalogue and sound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.ranks import mean_rank, with_position
from chartwise.plans.accounts import collapse_snapshots
from chartwise.plans.artists import audio_means
from chartwise.plans.popularity import artist_profile, popular_artists
from chartwise.schemas import ARTIST_AUDIO_MEANS
from chartwise.session import materialize
from chartwise.sources.tables import Tables

ACCOUNT_DRIVERS = ("tweets", "following", "followers", "likes", "media", "verified")
DRIVERS = ("total_tracks", *ACCOUNT_DRIVERS, *ARTIST_AUDIO_MEANS)


def driver_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per artist with known followers: artist_id, follower_count, popular, and the eighteen drivers."""
    t = Tables(spark, base_dir)
    artists = artist_profile(spark, base_dir).where(F.col("follower_count").isNotNull()).select(
        "artist_id", "follower_count", "handle", "total_tracks")
    accounts = collapse_snapshots(t.twitter.where(F.col("username").isNotNull()))
    # Artists without a handle stay out of the join on it.
    linked = artists.where(F.col("handle").isNotNull()).join(accounts, F.col("handle") == F.col("username")).select(
        "artist_id", *ACCOUNT_DRIVERS)
    # Means that differ by rounding only are ties.
    sound = audio_means(t.tracks, ARTIST_AUDIO_MEANS).select(
        "artist_id", *[F.round(c, 9).alias(c) for c in ARTIST_AUDIO_MEANS])
    popular = popular_artists(spark, base_dir).select("artist_id", F.lit(True).alias("popular"))
    return (artists.join(linked, "artist_id", "left").join(sound, "artist_id", "left").join(popular, "artist_id", "left")
            .select("artist_id", "follower_count", F.coalesce("popular", F.lit(False)).alias("popular"),
                    *[F.col(d).cast("double").alias(d) for d in DRIVERS]))


def popularity_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlation of each driver with followers, and its medians for popular and other artists."""
    wide = driver_table(spark, base_dir)
    rows = materialize(wide.select("follower_count", "popular", F.explode(F.array(*[
        F.struct(F.lit(d).alias("driver"), F.col(d).alias("x")) for d in DRIVERS])).alias("at"))
        .select("at.*", "follower_count", "popular").where(F.col("x").isNotNull()))
    ranked = with_position(rows, ["driver"], "x", "x")
    ranked = with_position(ranked, ["driver"], "follower_count", "y")
    ranked = with_position(ranked, ["driver", "popular"], "x", "own")
    correlations = ranked.groupBy("driver").agg(
        F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"),
        F.min("follower_count").alias("fewest"), F.max("follower_count").alias("highest"),
        F.corr(mean_rank("x"), mean_rank("y")).alias("r"))
    # The median's places among the values of the driver and class, from 0.
    size = F.col("size")
    lower, upper = F.floor((size - 1) / 2), F.floor(size / 2)
    holds = lambda place: (F.col("own_below") <= place) & (place < F.col("own_below") + F.col("own_ties"))
    sizes = ranked.groupBy("driver", "popular").agg(F.count("*").alias("size"))
    medians = (ranked.join(F.broadcast(sizes), ["driver", "popular"]).groupBy("driver", "popular")
               .agg(((F.max(F.when(holds(lower), F.col("x"))) + F.max(F.when(holds(upper), F.col("x")))) / 2).alias("median"))
               .groupBy("driver").agg(F.max(F.when(F.col("popular"), F.col("median"))).alias("median_popular"),
                                      F.max(F.when(~F.col("popular"), F.col("median"))).alias("median_other")))
    # Every driver has a row, also one that no artist has.
    names = spark.createDataFrame([(d,) for d in DRIVERS], "driver string")
    varies = (F.col("least") < F.col("most")) & (F.col("fewest") < F.col("highest"))
    return (names.join(correlations, "driver", "left").join(medians, "driver", "left")
            .select("driver", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(varies, F.col("r")).alias("rank_r"),
                    "median_popular", "median_other"))
