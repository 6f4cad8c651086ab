"""Loading the source tables, checking the copies, and keeping keyed tables.

* ``tsv_round_trip`` and ``stage_datasets``: tab-separated working copies
  that survive free text.
* ``clean_twitter_accounts``: type and null cleaning of account snapshots.
* ``load_and_reconcile`` and ``reconcile_year_counts``: load catalogue tables
  and compare each copy with its source, check by check and group by group.
* ``merge_artist_snapshots``: upsert artist snapshots into a keyed table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.plans.accounts import parse_count
from chartwise.schemas import ACCOUNT_METRICS, ARTIST_SOCIALS, TABLES, TWITTER_TEXT
from chartwise.session import checkpoint_root, work_dir
from chartwise.sources.store import content_digest, is_complete, list_names
from chartwise.sources.tables import Tables
from chartwise.sources.text import read_tsv, write_tsv

STAGED = ("albums", "artist_socials", "twitter")


def tsv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write account snapshots as tab-separated text and read them back."""
    out_dir = out_dir or f"{work_dir(spark, 'tsv_round_trip')}/twitter_tsv"
    write_tsv(Tables(spark, base_dir).twitter, out_dir)
    return read_tsv(spark, out_dir, TABLES["twitter"])


def null_cells(df: DataFrame) -> DataFrame:
    """One row: the number of null cells in ``df``."""
    total = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
    return df.agg(F.count("*").alias("rows"), total.alias("null_cells"))


def stage_datasets(spark: SparkSession, base_dir: str, stage_dir: str | None = None,
                   tables=STAGED) -> DataFrame:
    """Copy each table to tab-separated text once, then read every copy back.

    A copy lies in a folder named by the digest of its table's rows. If Spark's
    ``_SUCCESS`` marker is there, the copy is complete and is not written again;
    a copy left incomplete by a stop is rewritten, and a changed table is copied
    afresh. The copies
    are registered as temporary views under the table names. Returns one row
    per table: table_name, rows, columns and null_cells of the copy read back.
    """
    stage_dir = stage_dir or f"{checkpoint_root(spark)}/chartwise/stage_datasets"
    t = Tables(spark, base_dir)
    out = []
    for name in tables:
        path = f"{stage_dir}/{name}-{content_digest(getattr(t, name))}"
        if not is_complete(spark, path):
            write_tsv(getattr(t, name), path)
        copy = read_tsv(spark, path, TABLES[name])
        copy.createOrReplaceTempView(name)
        out.append(null_cells(copy).select(F.lit(name).alias("table_name"), "rows",
                                           F.lit(len(copy.columns)).alias("columns"), "null_cells"))
    return reduce(DataFrame.unionByName, out)


def clean_accounts(twitter: DataFrame) -> DataFrame:
    """Text nulls become '', media becomes a number (0 when not digits), metric nulls 0."""
    cleaned = {c: F.coalesce(F.col(c), F.lit("")) for c in TWITTER_TEXT}
    cleaned["media"] = F.coalesce(parse_count("media"), F.lit(0)).cast("long")
    cleaned.update({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ACCOUNT_METRICS})
    cleaned["verified"] = F.coalesce(F.col("verified"), F.lit(0)).cast("int")
    return twitter.withColumns(cleaned).select(*twitter.columns)


def clean_twitter_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every account snapshot and write the rows to a Parquet folder."""
    out_dir = out_dir or f"{work_dir(spark, 'clean_twitter_accounts')}/twitter_clean"
    clean_accounts(Tables(spark, base_dir).twitter).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def year_counts(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Album rows per year on each side, one row per year present on either.

    Every year is judged alone, so errors in two years cannot cancel.
    """
    a = source.groupBy(F.col("year").alias("src_year")).agg(F.count("*").alias("source_rows"))
    b = loaded.groupBy(F.col("year").alias("dst_year")).agg(F.count("*").alias("loaded_rows"))
    j = a.join(b, F.col("src_year").eqNullSafe(F.col("dst_year")), "full_outer")
    diff = F.col("loaded_rows") - F.col("source_rows")
    return j.select(F.coalesce("src_year", "dst_year").alias("year"),
                    F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows")
                    ).withColumn("difference", diff).withColumn("ok", F.col("difference") == 0)


def reconcile_year_counts(spark: SparkSession, base_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Album counts per year of the source against a loaded copy (default: itself)."""
    source = Tables(spark, base_dir).albums
    loaded = Tables(spark, loaded_dir).albums if loaded_dir else source
    return year_counts(source, loaded)


def _check(table: str, name: str, src: DataFrame, dst: DataFrame, value) -> DataFrame:
    a = src.agg(value.alias("source_value"))
    b = dst.agg(value.alias("loaded_value"))
    return a.select(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                    F.lit(None).cast("string").alias("group_value"),
                    F.col("source_value").cast("double"), b.scalar().cast("double").alias("loaded_value"))


def reconcile(sources: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Checks of each loaded table against its source: row counts, album rows
    per year, and means of follower_count and likes rounded half to even."""
    checks = [_check(n, "rows", sources[n], loaded[n], F.count("*")) for n in STAGED]
    years = year_counts(sources["albums"], loaded["albums"]).select(
        F.lit("albums").alias("table_name"), F.lit("year_rows").alias("check_name"),
        F.col("year").cast("string").alias("group_value"),
        F.col("source_rows").cast("double").alias("source_value"),
        F.col("loaded_rows").cast("double").alias("loaded_value"))
    checks += [years,
               _check("artist_socials", "mean_follower_count", sources["artist_socials"],
                      loaded["artist_socials"], F.bround(F.avg("follower_count"), 0)),
               _check("twitter", "mean_likes", sources["twitter"], loaded["twitter"],
                      F.bround(F.avg("likes"), 0))]
    out = reduce(DataFrame.unionByName, checks)
    return out.withColumn("ok", F.col("source_value").eqNullSafe(F.col("loaded_value")))


def load_and_reconcile(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                       database: str = "default") -> DataFrame:
    """Replace catalogue tables albums, artist_socials and twitter with the
    source rows, then check each loaded table against its source.

    The tables are written as external Parquet tables under ``table_dir``
    (default: a new folder under the checkpoint folder). The checks are
    written beside them and returned; the job raises when any check fails.
    """
    table_dir = table_dir or work_dir(spark, "load_and_reconcile")
    # Fully qualified, so temporary views of the same names never shadow the tables.
    prefix = f"spark_catalog.{database}."
    t = Tables(spark, base_dir)
    sources = {n: getattr(t, n) for n in STAGED}
    for n, df in sources.items():
        df.write.mode("overwrite").option("path", f"{table_dir}/{n}").saveAsTable(f"{prefix}{n}")
    loaded = {n: spark.table(f"{prefix}{n}") for n in STAGED}
    reconcile(sources, loaded).write.mode("overwrite").parquet(f"{table_dir}/_reconciliation")
    result = spark.read.parquet(f"{table_dir}/_reconciliation")
    failed = result.where(~F.col("ok")).count()
    if failed:
        raise RuntimeError(f"{failed} reconciliation checks failed; see {table_dir}/_reconciliation")
    return result


SNAPSHOT_STATE = T.StructType([
    T.StructField("artist_id", T.StringType()), T.StructField("follower_count", T.LongType()),
    T.StructField("snapshots", T.LongType()), T.StructField("twitter", T.StringType()),
    T.StructField("instagram", T.StringType())])
#: Parts that the keyed table is stored in, by a hash of the artist; a merge replaces those it has artists of.
SLICES = 16


def merge_snapshots(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of artist snapshots into the keyed state.

    Maxima ignore nulls and snapshot counts add, so the result does not depend
    on batch order or splitting. State and batch meet in one aggregation.
    """
    new = batch.select("artist_id", "follower_count", F.lit(1).cast("long").alias("snapshots"), "twitter", "instagram")
    return state.select(new.columns).union(new).groupBy("artist_id").agg(
        F.max("follower_count").alias("follower_count"), F.sum("snapshots").alias("snapshots"),
        F.max("twitter").alias("twitter"), F.max("instagram").alias("instagram"))


def _stored_slices(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType([*SNAPSHOT_STATE.fields, T.StructField("merge", T.LongType()), T.StructField("slice", T.IntegerType())])
    if not any(name.startswith("slice=") for name in list_names(spark, table_dir)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)


def merge_into_slices(spark: SparkSession, batch: DataFrame, table_dir: str, number: int, slices: int = SLICES) -> None:
    """Merge a batch into the keyed table in place, as merge number ``number``.

    Spark replaces only the slices that the batch has artists of; the files of
    all others stay as they are. Each slice keeps the number of its last
    merge, so a merge that was stopped between slices can be repeated under
    its number: it passes over the slices that have it already. ``slices`` must
    stay the same for a table.
    """
    batch = batch.withColumn("slice", F.pmod(F.xxhash64("artist_id"), F.lit(slices)).cast("int"))
    table = _stored_slices(spark, table_dir)
    # At most one number for each slice.
    done = {r.slice for r in table.groupBy("slice").agg(F.max("merge").alias("merge")).where(F.col("merge") >= number).collect()}
    touched = [r.slice for r in batch.select("slice").distinct().collect() if r.slice not in done]
    if not touched:
        return
    here = F.col("slice").isin(touched)
    merged = merge_snapshots(table.where(here), batch.where(here)).withColumn("merge", F.lit(number).cast("long")).withColumn(
        "slice", F.pmod(F.xxhash64("artist_id"), F.lit(slices)).cast("int"))
    (merged.repartition("slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slice").parquet(table_dir))


def merge_artist_snapshots(spark: SparkSession, base_dir: str, table_dir: str | None = None, batches: int = 1,
                           first: int | None = None) -> DataFrame:
    """Merge artist_socials into a table keyed by artist, in ``batches`` batches.

    Rows are assigned to batches by a hash of the whole row. Merges are
    numbered from ``first`` on, by default after the table's last one; to
    repeat a run that was stopped, give its first number again.
    """
    table_dir = table_dir or f"{work_dir(spark, 'merge_artist_snapshots')}/artists"
    if first is None:
        first = (_stored_slices(spark, table_dir).agg(F.max("merge")).first()[0] or 0) + 1
    socials = Tables(spark, base_dir).artist_socials
    part = F.pmod(F.xxhash64(*[F.col(c) for c in ARTIST_SOCIALS.fieldNames()]), F.lit(batches))
    for number in range(batches):
        merge_into_slices(spark, socials.where(part == number), table_dir, first + number)
    return _stored_slices(spark, table_dir).select(SNAPSHOT_STATE.fieldNames())
