"""First-look summaries of the tables: shapes, nulls, repeats, types, counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.operators.quantiles import exact_quantiles_by_column
from chartwise.operators.stats import column_null_counts as null_counts_of
from chartwise.operators.stats import describe_numeric, spark_type_name
from chartwise.schemas import ARTIST_AUDIO_MEANS, TABLES, TRACK_NUMERIC
from chartwise.sources.tables import Tables

MUSIC_TABLES = ("albums", "tracks", "artist_socials", "twitter", "album_payloads", "feature_payloads")
CORE_TABLES = ("albums", "tracks", "artist_socials", "twitter")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_shapes(spark: SparkSession, base_dir: str, tables=MUSIC_TABLES) -> DataFrame:
    """Row and column counts of every table."""
    t = Tables(spark, base_dir)
    return _union([getattr(t, n).agg(F.count("*").alias("rows")).select(
        F.lit(n).alias("table_name"), "rows", F.lit(len(TABLES[n].fields)).alias("columns"))
        for n in tables])


def column_null_counts(spark: SparkSession, base_dir: str, tables=CORE_TABLES) -> DataFrame:
    """Per column of each table: type, nulls (NaN counts as null) and non-nulls."""
    t = Tables(spark, base_dir)
    return _union([null_counts_of(getattr(t, n), n) for n in tables])


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct whole rows, repeats and the largest group of copies."""
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("c"))
    return groups.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.coalesce(F.max("c"), F.lit(0)).cast("long").alias("largest_group"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "largest_group")


def duplicate_row_counts(spark: SparkSession, base_dir: str, tables=MUSIC_TABLES) -> DataFrame:
    """How many rows of each table exactly repeat another row."""
    t = Tables(spark, base_dir)
    return _union([duplicate_rows(getattr(t, n), n) for n in tables])


def inferred_types(df: DataFrame, table_name: str) -> DataFrame:
    """The narrowest nullable type per column.

    A floating column whose non-null, non-NaN values are all whole numbers in
    the 64-bit range becomes BIGINT; integer columns become BIGINT except INT;
    strings are never parsed; an entirely null column keeps its type. All
    floating columns are checked in one aggregation.
    """
    checks = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            x = F.col(f.name).cast("double")
            valid = x.isNotNull() & ~F.isnan(x)
            # The cast gives the largest BIGINT for anything above it, which as a double is 2^63.
            whole = (x.try_cast("long").cast("double") == x) & (x < 2.0 ** 63)
            checks += [F.count_if(valid).alias(f"v_{f.name}"),
                       F.count_if(valid & F.coalesce(whole, F.lit(False))).alias(f"w_{f.name}")]
        elif isinstance(f.dataType, (T.ByteType, T.ShortType, T.LongType)):
            checks.append(F.count(f.name).alias(f"v_{f.name}"))
    wide = df.agg(*checks) if checks else df.sparkSession.range(1).select()
    cells = []
    for pos, f in enumerate(df.schema.fields, start=1):
        src = spark_type_name(f.dataType)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            v, w = F.col(f"v_{f.name}"), F.col(f"w_{f.name}")
            inferred = F.when((v > 0) & (v == w), F.lit("BIGINT")).otherwise(F.lit(src))
        elif isinstance(f.dataType, (T.ByteType, T.ShortType, T.LongType)):
            inferred = F.when(F.col(f"v_{f.name}") > 0, F.lit("BIGINT")).otherwise(F.lit(src))
        else:
            inferred = F.lit(src)
        cells.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                              F.lit(pos).alias("position"), F.lit(src).alias("source_type"),
                              inferred.alias("inferred_type")))
    return wide.select(F.inline(F.array(*cells)))


def infer_column_types(spark: SparkSession, base_dir: str, tables=CORE_TABLES) -> DataFrame:
    t = Tables(spark, base_dir)
    return _union([inferred_types(getattr(t, n), n) for n in tables])


def albums_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album rows per release year with share and rank, null year its own group."""
    albums = Tables(spark, base_dir).albums
    total = albums.agg(F.count("*")).scalar()
    per_year = albums.groupBy("year").agg(F.count("*").alias("rows"))
    # One row per distinct year: the ranking window sees a handful of rows.
    w = Window.orderBy(F.desc("rows"), F.asc_nulls_last("year"))
    return per_year.select("year", "rows", (F.col("rows") / total).alias("share"),
                           F.row_number().over(w).cast("int").alias("rank"))


def artist_track_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist (nulls one group): album rows, total tracks, distinct albums."""
    albums = Tables(spark, base_dir).albums
    return albums.groupBy("artist_id").agg(
        F.count("*").alias("albums"),
        F.sum("track_count").cast("long").alias("total_tracks"),
        F.count_distinct("album_id").alias("distinct_albums"))


def artist_audio_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist (nulls one group): track rows and mean audio features."""
    tracks = Tables(spark, base_dir).tracks
    return tracks.groupBy("artist_id").agg(
        F.count("*").alias("tracks"), *[F.avg(c).alias(c) for c in ARTIST_AUDIO_MEANS])


def artist_name_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (artist_id, artist_name) pairs with rows and names per artist."""
    tracks = Tables(spark, base_dir).tracks
    pairs = tracks.groupBy("artist_id", "artist_name").agg(F.count("*").alias("tracks"))
    # After grouping an artist has one row per spelling, so this window's
    # partitions stay small even for the largest artist.
    return pairs.withColumn("names_for_artist", F.count("*").over(Window.partitionBy("artist_id")))


def describe_audio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric track column."""
    return describe_numeric(Tables(spark, base_dir).tracks, TRACK_NUMERIC)


DURATION_PROBS = (0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 0.99)


def track_duration_quantiles(spark: SparkSession, base_dir: str, probs=DURATION_PROBS) -> DataFrame:
    """Exact percentiles of duration_ms and tempo over every track row."""
    return exact_quantiles_by_column(Tables(spark, base_dir).tracks, ["duration_ms", "tempo"], probs)


def approx_distinct_artists(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null artist_id per table.

    With rsd 0.01 Spark keeps 2^14 registers, a standard error near 0.8 %,
    so a 3 % error is beyond three and a half standard errors. Memory per
    partition is fixed whatever the number of artists.
    """
    t = Tables(spark, base_dir)
    return _union([getattr(t, n).agg(F.approx_count_distinct("artist_id", rsd).cast("double")
                                     .alias("estimate")).select(F.lit(n).alias("table_name"), "estimate")
                   for n in ("albums", "tracks", "artist_socials")])

