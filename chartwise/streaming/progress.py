"""A running collection followed day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.payloads import accept_repeated_keys, album_tracks, is_readable
from chartwise.session import work_dir
from chartwise.streaming.counts import complete_parts
from chartwise.streaming.sources import run_to_end, stream_table

DAYS = "day date, responses long, unreadable long"
TRACKS = "track_id string, day date"


def utc_day(moment: str) -> Column:
    """Calendar day in UTC of a timestamp column, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def stream_collection_progress(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day of fetching: responses, unreadable ones, and tracks seen for the first time.

    Each micro-batch writes its own day counts and its tracks' first days to
    folders named by its number, so a replayed one replaces its own rows. The
    result adds up the days and takes each track's earliest day, so a late
    response still moves its tracks to the day it was fetched.
    """
    out_dir = out_dir or work_dir(spark, "stream_collection_progress")
    accept_repeated_keys(spark)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        part = f"part=e{epoch:09d}"
        batch.groupBy(utc_day("fetched_at").alias("day")).agg(
            F.count("*").alias("responses"), F.count_if(~is_readable("payload", "albums")).alias("unreadable")
        ).write.mode("overwrite").parquet(f"{out_dir}/days/{part}")
        album_tracks(batch).where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
            F.min(utc_day("fetched_at")).alias("day")).write.mode("overwrite").parquet(f"{out_dir}/tracks/{part}")
        batch.unpersist()

    responses = stream_table(spark, base_dir, "album_payloads", max_files_per_trigger)
    run_to_end(responses.writeStream.foreachBatch(publish), f"{out_dir}/checkpoint")

    def landed(name: str, schema: str) -> DataFrame:
        parts = complete_parts(spark, f"{out_dir}/{name}")
        return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

    days = landed("days", DAYS).groupBy("day").agg(F.sum("responses").alias("responses"), F.sum("unreadable").alias("unreadable"))
    first_seen = (landed("tracks", TRACKS).groupBy("track_id").agg(F.min("day").alias("day"))
                  .groupBy("day").agg(F.count("*").alias("new_tracks")))
    return days.join(first_seen, "day", "left").select(
        "day", "responses", "unreadable", F.coalesce("new_tracks", F.lit(0)).alias("new_tracks"))
