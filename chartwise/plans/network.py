"""Who works with whom: artists listed under the same album."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.components import circles, steps_from
from chartwise.plans.artists import track_totals
from chartwise.plans.popularity import popular_artists
from chartwise.session import materialize
from chartwise.sources.tables import Tables

#: Artists of more tracks are compilations and bots.
MOST_TRACKS = 500


def neighbour_counts(links: DataFrame) -> DataFrame:
    """Per ``member`` the different others in its groups (``others``) and those of them with ``marked``.

    ``links`` holds each (group, member, marked) once. Everybody in a member's
    largest group counts by that group's size alone; only the members of its
    other groups are looked at one by one. Groups of the same members count as one.
    """
    digest = [F.sum(F.xxhash64("member", F.lit(seed)).cast("decimal(38,0)")).alias(f"digest_{seed}") for seed in (1, 2)]
    groups = links.groupBy("group").agg(F.count("*").alias("size"), F.count_if("marked").alias("size_marked"), *digest)
    groups = groups.where("size > 1").groupBy("size", "size_marked", "digest_1", "digest_2").agg(F.min("group").alias("group"))
    links = materialize(links.join(groups.select("group", "size", "size_marked"), "group"))
    largest = links.groupBy("member", "marked").agg(F.max(F.struct("size", "group", "size_marked")).alias("largest"))
    smaller = (links.join(largest.select("member", F.col("largest.group").alias("home")), "member")
               .where(F.col("group") != F.col("home")).select("group", F.col("member").alias("of"), "home"))
    met = smaller.join(links.select("group", "member", "marked"), "group").where(F.col("member") != F.col("of")) \
        .select("of", "home", "member", "marked").distinct()
    at_home = links.select(F.col("group").alias("home"), "member")
    further = met.join(at_home, ["home", "member"], "left_anti").groupBy(F.col("of").alias("member")).agg(
        F.count("*").alias("more"), F.count_if("marked").alias("more_marked"))
    none = F.lit(0)
    return largest.join(further, "member", "left").select(
        "member", (F.col("largest.size") - 1 + F.coalesce("more", none)).alias("others"),
        (F.col("largest.size_marked") - F.col("marked").cast("int") + F.coalesce("more_marked", none)).alias("others_marked"))


def artist_network(spark: SparkSession, base_dir: str, most_tracks: int = MOST_TRACKS) -> DataFrame:
    """Each artist's collaborators, its circle, and its distance to a popular artist.

    Artists of one album are collaborators. A circle is named after its
    smallest artist_id; ``steps_to_popular`` is null where it has no popular artist.
    """
    albums = Tables(spark, base_dir).albums.where(F.col("artist_id").isNotNull())
    popular = popular_artists(spark, base_dir).select("artist_id", F.lit(True).alias("popular"))
    artists = materialize(
        track_totals(albums).where(F.coalesce("total_tracks", F.lit(0)) <= most_tracks).join(popular, "artist_id", "left")
        .select("artist_id", F.coalesce("popular", F.lit(False)).alias("popular")))
    listed = albums.select("album_id", "artist_id").distinct().join(artists, "artist_id")
    links = listed.select(F.col("album_id").alias("group"), F.col("artist_id").alias("member"), F.col("popular").alias("marked"))
    # Most albums have one artist and link nobody.
    shared = links.groupBy("group").agg(F.count("*").alias("size")).where("size > 1").select("group")
    links = materialize(links.join(shared, "group", "left_semi"))
    per_artist = (neighbour_counts(links).join(circles(links), "member")
                  .join(steps_from(links, links.where("marked")), "member", "left"))
    none = F.lit(0)
    return artists.join(per_artist, F.col("artist_id") == F.col("member"), "left").select(
        "artist_id", "popular", F.coalesce("others", none).cast("long").alias("collaborators"),
        F.coalesce("others_marked", none).cast("long").alias("popular_collaborators"),
        F.coalesce("circle", "artist_id").alias("circle"),
        F.when(F.col("popular"), 0).otherwise(F.col("steps")).alias("steps_to_popular"))
