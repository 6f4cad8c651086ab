"""The whole study against the single analyses, and collection progress against a plain count."""

from collections import Counter, defaultdict
from datetime import timezone

import pytest

from chartwise.plans import catalog, collection, influence, study
from chartwise.streaming.progress import stream_collection_progress
from tests.conftest import data_dir


def test_answers_equal_the_single_analyses(spark, tmp_path):
    out = str(tmp_path / "study")
    rows = {(r.question, r.item): r.value for r in study.popularity_study(spark, data_dir(), out).collect()}
    expected = {("catalogue", r.track_bin): r.avg_followers for r in catalog.followers_by_track_bin(spark, data_dir()).collect()}
    for question, job in (("social", influence.social_influence), ("audio", influence.audio_influence)):
        expected |= {(question, r.col_b): r.r for r in job(spark, data_dir()).collect()
                     if r.col_a == "follower_count" != r.col_b}
    assert len(rows) == 25 and rows == {k: v if v is None else pytest.approx(v) for k, v in expected.items()}
    again = {(r.question, r.item): r.value for r in study.popularity_study(spark, data_dir(), out).collect()}
    assert again == {k: v if v is None else pytest.approx(v) for k, v in rows.items()}


@pytest.mark.parametrize("files", [None, 1])
def test_progress_in_any_order_and_after_a_restart(spark, tmp_path, files):
    source = spark.read.parquet(f"{data_dir()}/album_payloads.parquet")
    folder, out = str(tmp_path / "t" / "album_payloads.parquet"), str(tmp_path / "out")
    late, early = source.randomSplit([0.5, 0.5], seed=3)
    late.repartition(2).write.parquet(folder)
    stream_collection_progress(spark, str(tmp_path / "t"), out, files)
    early.repartition(2).write.mode("append").parquet(folder)
    found = {r.day: tuple(r)[1:] for r in stream_collection_progress(spark, str(tmp_path / "t"), out, files).collect()}

    def day(moment):
        return moment.astimezone(timezone.utc).date()

    responses = Counter(day(r.fetched_at) for r in source.select("fetched_at").collect())
    bad = Counter(day(r.fetched_at) for r in collection.quarantine_bad_payloads(spark, data_dir()).collect()
                  if r.source_table == "album_payloads")
    first = defaultdict(list)
    for r in collection.flatten_album_payloads(spark, data_dir()).select("track_id", "fetched_at").collect():
        first[r.track_id].append(day(r.fetched_at))
    new = Counter(min(days) for track, days in first.items() if track is not None)
    assert found == {d: (n, bad[d], new[d]) for d, n in responses.items()}
