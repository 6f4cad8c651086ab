"""The whole study in one run: load, check, answer, save.

Three questions are asked of popularity: does it go with catalogue size, with
social presence, with how the music sounds? The catalogue tables are loaded
and checked first, and every answer is computed from the loaded copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.distributions import joint_counts
from chartwise.operators.stats import correlation_matrix
from chartwise.plans.catalog import catalog_rows, mean_followers_by_bin, top_by_followers_with_tracks
from chartwise.plans.influence import ACCOUNT_FIELDS, SOCIAL_COLUMNS, artist_audio_followers, linked_accounts
from chartwise.plans.loading import STAGED, load_and_reconcile
from chartwise.plans.popularity import handled_band
from chartwise.schemas import ARTIST_AUDIO_MEANS
from chartwise.session import checkpoint_root, materialize
from chartwise.sources.tables import Tables


def popularity_study(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     database: str = "default") -> DataFrame:
    """Run the study and return its answers: question, item, value.

    The tables and every answer are written under ``out_dir`` (default: one
    folder under the session's checkpoint folder, replaced by each run). The
    run fails before any analysis if a loaded table differs from its source.
    """
    out_dir = out_dir or f"{checkpoint_root(spark)}/chartwise/popularity_study"
    load_and_reconcile(spark, base_dir, f"{out_dir}/tables", database)
    albums, socials, twitter = (spark.table(f"spark_catalog.{database}.{name}") for name in STAGED)
    tracks = Tables(spark, base_dir).tracks

    linked = materialize(linked_accounts(socials, twitter).select(*SOCIAL_COLUMNS))
    sound = materialize(artist_audio_followers(socials, tracks))
    catalog = materialize(catalog_rows(socials, twitter, albums, tracks))
    audio_columns = ("follower_count", *ARTIST_AUDIO_MEANS)
    answers = {
        "social_influence": correlation_matrix(linked, SOCIAL_COLUMNS),
        "audio_influence": correlation_matrix(sound, audio_columns),
        "social_pairwise_density": joint_counts(linked, SOCIAL_COLUMNS),
        "audio_pairwise_density": joint_counts(sound, audio_columns, slack=1e-9),
        "popularity_band_200": handled_band(socials, twitter, albums, 200),
        "popularity_band_500": handled_band(socials, twitter, albums, 500),
        "followers_by_track_bin": mean_followers_by_bin(catalog),
        "top_artists_by_track_count": top_by_followers_with_tracks(catalog),
    }
    for name, answer in answers.items():
        answer.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    def correlations(question: str, name: str, items) -> DataFrame:
        found = spark.read.parquet(f"{out_dir}/{name}")
        return found.where((F.col("col_a") == "follower_count") & F.col("col_b").isin(*items)).select(
            F.lit(question).alias("question"), F.col("col_b").alias("item"), F.col("r").alias("value"))

    bins = spark.read.parquet(f"{out_dir}/followers_by_track_bin").select(
        F.lit("catalogue").alias("question"), F.col("track_bin").alias("item"), F.col("avg_followers").alias("value"))
    return (bins.unionByName(correlations("social", "social_influence", ACCOUNT_FIELDS))
            .unionByName(correlations("audio", "audio_influence", ARTIST_AUDIO_MEANS)))
