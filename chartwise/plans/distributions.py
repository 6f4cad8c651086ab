"""Distribution tables behind the exploration plots, and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.operators import distributions as dist
from chartwise.operators.profile import profile_columns as profile_of
from chartwise.plans.influence import (PLOT_COLUMNS, SOCIAL_COLUMNS, artist_audio_followers, classed_artists,
                                       linked_accounts)
from chartwise.schemas import ARTIST_AUDIO_MEANS, TRACK_NUMERIC
from chartwise.session import materialize
from chartwise.sources.tables import Tables

CLASSED_COLUMNS = ("follower_count", *PLOT_COLUMNS)


def histograms(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of every numeric track column."""
    return dist.histograms(Tables(spark, base_dir).tracks, TRACK_NUMERIC, bins)


def pairwise_density(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Scatter-matrix grid counts of artist followers and audio means, by class."""
    t = Tables(spark, base_dir)
    rows = materialize(classed_artists(t.artist_socials, t.tracks))  # read several times below
    return dist.pairwise_density(rows, CLASSED_COLUMNS, "popularity_class", bins)


def social_pairwise_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scatter-matrix grid counts of artist followers and the metrics of linked accounts."""
    t = Tables(spark, base_dir)
    rows = materialize(linked_accounts(t.artist_socials, t.twitter).select(*SOCIAL_COLUMNS))
    return dist.joint_counts(rows, SOCIAL_COLUMNS)


def audio_pairwise_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scatter-matrix grid counts of artist followers and all mean audio features."""
    t = Tables(spark, base_dir)
    rows = materialize(artist_audio_followers(t.artist_socials, t.tracks))
    # Means of equal values may differ in the last digits; the slack keeps them in one bin.
    return dist.joint_counts(rows, ("follower_count", *ARTIST_AUDIO_MEANS), slack=1e-9)


def class_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of artist followers and audio means per popularity class."""
    t = Tables(spark, base_dir)
    rows = materialize(classed_artists(t.artist_socials, t.tracks))  # read several times below
    return dist.class_density(rows, CLASSED_COLUMNS, "popularity_class", points)


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the scraped account snapshots."""
    return profile_of(Tables(spark, base_dir).twitter)
