"""Label reach, joint grids and the collection backlog, against plain Python and SQL."""

from collections import Counter

import pytest

from chartwise.operators.distributions import joint_counts
from chartwise.plans import catalog, collection, distributions, influence
from tests.conftest import check_against_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_followers_by_label(spark, scale):
    check_against_sql(catalog.followers_by_label(spark, data_dir(scale)), "followers_by_label", scale)


def test_joint_counts_equal_a_plain_loop(spark):
    rows = [(k % 7, None if k % 5 == 0 else k * 0.5, 3) for k in range(50)]
    found = {tuple(r)[:4]: r[4] for r in joint_counts(spark.createDataFrame(rows, "a int, b double, c int"), ["a", "b", "c"]).collect()}
    ranges = [(0, 6), (0.5, 24.5), (3, 3)]
    expected = Counter()
    for row in rows:
        place = [None if v is None else 1 if lo == hi else min(int(10 * (v - lo) / (hi - lo)) + 1, 10)
                 for v, (lo, hi) in zip(row, ranges)]
        for i, x in enumerate("abc"):
            for j, y in enumerate("abc"):
                if place[i] is not None and place[j] is not None:
                    expected[x, y, place[i], place[j]] += 1
    assert found == expected


@pytest.mark.parametrize("density, correlations", [
    (distributions.social_pairwise_density, influence.social_influence),
    (distributions.audio_pairwise_density, influence.audio_influence)])
def test_grids_hold_every_pair_of_the_correlations(spark, density, correlations):
    counts, mirrored = Counter(), {}
    for r in density(spark, data_dir()).collect():
        counts[r.col_x, r.col_y] += r["count"]
        mirrored[r.col_x, r.col_y, r.bin_x, r.bin_y] = r["count"]
    assert counts == {(r.col_a, r.col_b): r.n for r in correlations(spark, data_dir()).collect() if r.n}
    assert all(mirrored[y, x, j, i] == n for (x, y, i, j), n in mirrored.items())


def test_backlog_lists_albums_with_missing_tracks(spark, tmp_path):
    store = str(tmp_path / "s")
    rows = {r.album_id: r for r in collection.collection_backlog(spark, data_dir(), store).collect()}
    held = {}
    for r in collection.track_store(spark, data_dir(), store).read().select("album_id", "track_id").collect():
        held.setdefault(r.album_id, set()).add(r.track_id)
    fetched = {r.album_id for r in collection.flatten_album_payloads(spark, data_dir()).select("album_id").collect()}
    albums = collection.qualifying_albums(spark.read.parquet(f"{data_dir()}/albums.parquet")).collect()
    assert set(rows) == {a.album_id for a in albums if len(held.get(a.album_id, ())) < a.track_count} and rows
    for r in rows.values():
        assert r.stored_tracks == len(held.get(r.album_id, ())) == r.expected_tracks - r.missing_tracks
        assert r.fetched or r.album_id not in fetched
