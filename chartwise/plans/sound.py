"""Kinds of sound: artists grouped by their mean audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.clusters import group_rows, scaled
from chartwise.plans.artists import audio_means
from chartwise.plans.popularity import popular_artists
from chartwise.schemas import ARTIST_AUDIO_MEANS
from chartwise.session import materialize, work_dir
from chartwise.sources.tables import Tables

SOUND_GROUPS = 8


def artist_sound_groups(spark: SparkSession, base_dir: str, groups: int = SOUND_GROUPS, seed: int = 0,
                        out_dir: str | None = None) -> DataFrame:
    """Each artist's kind of sound, how typical it is of it, and whether the artist is popular.

    Artists with all eleven mean features are grouped by k-means over the
    scaled means; ``distance`` is that to the group's own mean. Writes
    ``<out_dir>/groups``: artists, share of popular ones and mean features of
    each group, so that a group can be told by its sound.
    """
    out_dir = out_dir or work_dir(spark, "artist_sound_groups")
    means = audio_means(Tables(spark, base_dir).tracks, ARTIST_AUDIO_MEANS).na.drop()
    means = materialize(means)
    popular = popular_artists(spark, base_dir).select("artist_id", F.lit(True).alias("popular"))
    placed = materialize(
        group_rows(scaled(means, ARTIST_AUDIO_MEANS), ARTIST_AUDIO_MEANS, groups, seed).join(popular, "artist_id", "left")
        .select("artist_id", (F.col("g") + 1).cast("int").alias("sound_group"), "distance",
                F.coalesce("popular", F.lit(False)).alias("popular")))
    (placed.join(means, "artist_id").groupBy("sound_group")
     .agg(F.count("*").alias("artists"), F.avg(F.col("popular").cast("int")).alias("popular_share"),
          *[F.avg(c).alias(c) for c in ARTIST_AUDIO_MEANS])
     .write.mode("overwrite").parquet(f"{out_dir}/groups"))
    return placed
