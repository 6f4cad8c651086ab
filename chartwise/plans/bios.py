"""What account bios say about popular artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.plans.popularity import artist_profile, popular_artists
from chartwise.session import materialize
from chartwise.sources.tables import Tables

#: Letters and decimal digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def bio_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists with each word in their account's bios, and how much commoner popular ones are among them.

    ``lift`` is 1 for a word that says nothing. Artists are counted per account
    before any bio is read, so an account that many artists name is cut into words once.
    """
    popular = popular_artists(spark, base_dir).select("artist_id", F.lit(1).alias("popular"))
    artists = artist_profile(spark, base_dir).where("follower_count is not null and handle is not null")
    handles = artists.select("artist_id", "handle").join(popular, "artist_id", "left").groupBy("handle").agg(
        F.count("*").alias("artists"), F.count("popular").alias("popular_artists"))
    bios = Tables(spark, base_dir).twitter.where("username is not null and bio is not null").select("username", "bio").distinct()
    told = materialize(bios.join(handles, F.col("username") == F.col("handle")).select("handle", "artists", "popular_artists", "bio"))
    everybody = told.select("handle", "artists", "popular_artists").distinct().agg(
        (F.sum("popular_artists") / F.sum("artists")).alias("share")).scalar()
    word = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("bio", F.lit(WORD), F.lit(0)), F.lower)))
    words = told.select("handle", "artists", "popular_artists", word.alias("word")).distinct().groupBy("word").agg(
        F.sum("artists").alias("artists"), F.sum("popular_artists").alias("popular_artists"))
    return words.withColumn("share", everybody).select(
        "word", "artists", "popular_artists",
        F.when(F.col("share") > 0, F.col("popular_artists") / F.col("artists") / F.col("share")).alias("lift"))
