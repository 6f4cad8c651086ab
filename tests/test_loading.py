"""Loading, staging, cleaning and reconciliation."""

import pytest
from pyspark.sql import functions as F

from chartwise.plans import loading
from chartwise.schemas import TWITTER
from chartwise.sources.text import read_tsv, write_tsv
from tests.conftest import check_against_sql, data_dir

WITH_SQL = ["tsv_round_trip", "clean_twitter_accounts", "reconcile_year_counts", "merge_artist_snapshots",
            "stage_datasets", "load_and_reconcile"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, name, scale):
    check_against_sql(getattr(loading, name)(spark, data_dir(scale)), name, scale)


def test_tsv_edge_text(spark, tmp_path):
    # Made-up free text: a tab, a newline, quotes, the text NA, spaces, an empty string.
    texts = ["a\tb", "line1\nline2", 'say "hi"', "NA", "  padded  ", "", None, "é 🎵", "back\\slash"]
    rows = [(str(i), t) + (None,) * 15 for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, TWITTER)
    path = str(tmp_path / "t")
    write_tsv(df, path)
    back = {r.id: r.name for r in read_tsv(spark, path, TWITTER).collect()}
    for i, t in enumerate(texts):
        assert back[str(i)] == (None if t == "" else t)


def test_stage_skips_complete_copies(spark, tmp_path):
    stage = str(tmp_path / "stage")
    loading.stage_datasets(spark, data_dir("sf0.001"), stage).collect()
    (marker,) = (tmp_path / "stage").glob("albums-*/_SUCCESS")
    before = marker.stat().st_mtime_ns
    again = loading.stage_datasets(spark, data_dir("sf0.001"), stage).collect()
    assert marker.stat().st_mtime_ns == before
    assert {r.table_name for r in again} == {"albums", "artist_socials", "twitter"}
    assert spark.table("albums").count() == spark.read.parquet(f"{data_dir('sf0.001')}/albums.parquet").count()


def test_year_counts_report_each_year(spark):
    src = spark.createDataFrame([(1,), (1,), (2,)], "year int")
    dst = spark.createDataFrame([(1,), (2,), (2,), (None,)], "year int")
    out = {r.year: r for r in loading.year_counts(src, dst).collect()}
    assert out[1].difference == -1 and out[2].difference == 1 and not out[1].ok and not out[2].ok
    assert out[None].source_rows == 0 and out[None].loaded_rows == 1


def test_load_and_reconcile_passes_and_catches_damage(spark, tmp_path):
    out = loading.load_and_reconcile(spark, data_dir("sf0.001"), str(tmp_path / "tables"))
    assert out.where(~F.col("ok")).count() == 0
    names = {r.check_name for r in out.collect()}
    assert names == {"rows", "year_rows", "mean_follower_count", "mean_likes"}
    src = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in loading.STAGED}
    damaged = dict(src, albums=src["albums"].where("year IS NULL OR year <> 2019"))
    bad = loading.reconcile(src, damaged).where(~F.col("ok")).collect()
    assert {(r.check_name, r.group_value) for r in bad} >= {("rows", None), ("year_rows", "2019")}


def test_merge_is_independent_of_batching(spark, tmp_path):
    one = loading.merge_artist_snapshots(spark, data_dir("sf0.01"), str(tmp_path / "a"), batches=1)
    four = loading.merge_artist_snapshots(spark, data_dir("sf0.01"), str(tmp_path / "b"), batches=4)
    assert one.exceptAll(four).count() == 0 and four.exceptAll(one).count() == 0


def test_a_merge_leaves_other_slices_alone_and_can_be_repeated(spark, tmp_path):
    table = tmp_path / "artists"
    socials = spark.read.parquet(f"{data_dir('sf0.01')}/artist_socials.parquet")
    loading.merge_into_slices(spark, socials, str(table), 1)
    files = {p: p.stat().st_mtime_ns for p in table.glob("slice=*/*.parquet")}
    one = socials.limit(1)
    loading.merge_into_slices(spark, one, str(table), 2)
    now = {p: p.stat().st_mtime_ns for p in table.glob("slice=*/*.parquet")}
    assert len(set(files) & set(now)) == len(files) - 1 and all(files[p] == now[p] for p in set(files) & set(now))

    # Merge 2 stopped after one slice: repeated with all its rows, it adds the others and counts none twice.
    loading.merge_into_slices(spark, socials, str(table), 2)
    seen = {r.artist_id: r.snapshots for r in spark.read.parquet(str(table)).collect()}
    once = {r.artist_id: r["count"] for r in socials.groupBy("artist_id").count().collect()}
    (stopped,) = {r.slice for r in spark.read.parquet(str(table)).where(F.col("artist_id") == one.first().artist_id).collect()}
    for r in spark.read.parquet(str(table)).collect():
        more = r.artist_id == one.first().artist_id
        assert seen[r.artist_id] == (once[r.artist_id] + more if r.slice == stopped else 2 * once[r.artist_id])
