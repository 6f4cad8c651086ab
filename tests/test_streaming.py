"""Streaming jobs end equal to their batch counterparts, in any arrival order,
and a restart on the same checkpoint neither loses nor repeats rows."""

import pytest
from pyspark.sql import functions as F

from chartwise.plans import collection, loading, summaries
from chartwise.schemas import TRACK_KEY
from chartwise.streaming import counts, ingest
from tests.conftest import check_against_sql, data_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """The sf0.01 tables with payloads and albums split into several files each."""
    out = tmp_path_factory.mktemp("split")
    src = data_dir("sf0.01")
    for name, parts in (("album_payloads", 3), ("feature_payloads", 4), ("albums", 3),
                        ("artist_socials", 3), ("tracks", 1), ("twitter", 1)):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        # Sort so that files hold different batches and arrive out of step.
        key = "batch_id" if "payloads" in name else df.columns[0]
        df.repartitionByRange(parts, key).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_year_counts_equal_batch(spark, split_dir, tmp_path):
    got = counts.stream_album_year_counts(spark, split_dir, str(tmp_path / "y"))
    want = summaries.albums_per_year(spark, split_dir).select("year", "rows")
    assert same(got, want)
    again = counts.stream_album_year_counts(spark, split_dir, str(tmp_path / "y"))
    assert same(again, want)


def test_best_followers_equal_merge(spark, split_dir, tmp_path):
    got = counts.stream_best_followers(spark, split_dir, str(tmp_path / "b"))
    want = loading.merge_artist_snapshots(spark, split_dir, str(tmp_path / "m")).select(
        "artist_id", "follower_count", "snapshots")
    assert same(got, want)
    again = counts.stream_best_followers(spark, split_dir, str(tmp_path / "b"))
    assert same(again, want)


@pytest.mark.parametrize("files", [1, 2])
def test_stream_ingest_equals_batch(spark, split_dir, tmp_path, files):
    out = str(tmp_path / "s")
    got = ingest.stream_ingest_tracks(spark, split_dir, out, max_files_per_trigger=files)
    assert got.groupBy(*TRACK_KEY).count().where("count > 1").count() == 0
    want = collection.ingest_tracks(spark, split_dir, str(tmp_path / "b"))
    assert same(got.select(*TRACK_KEY), want.select(*TRACK_KEY))
    payloads = [spark.read.parquet(f"{split_dir}/{name}_payloads.parquet") for name in ("album", "feature")]
    given = spark.read.parquet(f"{split_dir}/tracks.parquet").select(*got.columns).union(collection.new_tracks(*payloads))
    assert got.exceptAll(given.distinct()).count() == 0
    again = ingest.stream_ingest_tracks(spark, split_dir, out, max_files_per_trigger=files)
    assert same(again, got)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == collection.quarantine_bad_payloads(spark, split_dir).count()
    assert quarantined.where(F.col("batch_id").isNull()).count() == 0


def test_stream_ingest_takes_up_only_what_arrived_since(spark, split_dir, tmp_path):
    """Features land first, then some albums, then the rest; every later run writes new keys only."""
    base, out = tmp_path / "t", str(tmp_path / "out")
    spark.read.parquet(f"{split_dir}/tracks.parquet").write.parquet(str(base / "tracks.parquet"))
    spark.read.parquet(f"{split_dir}/feature_payloads.parquet").write.parquet(str(base / "feature_payloads.parquet"))
    albums = spark.read.parquet(f"{split_dir}/album_payloads.parquet")
    early = F.col("batch_id") % 2 == 0
    albums.where(early).write.parquet(str(base / "album_payloads.parquet"))
    ingest.stream_ingest_tracks(spark, str(base), out)
    files = set((tmp_path / "out" / "stored").glob("*.parquet"))
    # Earlier batches are fetched again beside the new ones.
    albums.write.mode("append").parquet(str(base / "album_payloads.parquet"))
    got = ingest.stream_ingest_tracks(spark, str(base), out)
    assert same(got.select(*TRACK_KEY), collection.ingest_tracks(spark, split_dir, str(tmp_path / "b")).select(*TRACK_KEY))
    added = set((tmp_path / "out" / "stored").glob("*.parquet")) - files
    fresh = spark.read.parquet(*map(str, added)).count()
    assert 0 < fresh < got.count() / 2


@pytest.mark.parametrize("name", ["stream_album_year_counts", "stream_best_followers"])
def test_stream_counts_match_sql(spark, name, tmp_path):
    check_against_sql(getattr(counts, name)(spark, data_dir("sf0.01"), str(tmp_path / name)), name)


def test_best_followers_picks_up_files_landing_between_runs(spark, tmp_path):
    src = spark.read.parquet(f"{data_dir('sf0.01')}/artist_socials.parquet")
    base = tmp_path / "landing"
    folder = str(base / "artist_socials.parquet")
    early, late = src.randomSplit([0.6, 0.4], seed=7)
    early.write.parquet(folder)
    out = str(tmp_path / "best")
    counts.stream_best_followers(spark, str(base), out)
    late.repartition(2).write.mode("append").parquet(folder)
    got = counts.stream_best_followers(spark, str(base), out)
    want = src.groupBy("artist_id").agg(F.max("follower_count").alias("follower_count"),
                                        F.count("*").alias("snapshots"))
    assert same(got, want)
    # Later micro-batches wrote only the artists they touched.
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.select("epoch").distinct().count() >= 2
    last = changes.agg(F.max("epoch")).first()[0]
    assert 0 < changes.where(F.col("epoch") == last).count() < want.count()


def test_latest_per_key(spark):
    changes = spark.createDataFrame(
        [("a", 1, 1, 0), ("a", 5, 2, 2), ("a", 3, 2, 1), ("b", 2, 1, 1), (None, 7, 1, 0), (None, 8, 2, 3)],
        "artist_id string, follower_count long, snapshots long, epoch long")
    got = {r.artist_id: (r.follower_count, r.snapshots) for r in counts.latest_per_key(changes, "artist_id").collect()}
    assert got == {"a": (5, 2), "b": (2, 1), None: (8, 2)}
