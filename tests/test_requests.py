"""Planned lookups against lists made from SQL over the source tables."""

import pytest

from chartwise.plans.requests import collection_requests
from tests.conftest import data_dir, duck, sql_text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_hold_everything_missing_in_order(spark, scale):
    con = duck(scale)
    for name in ("flatten_album_payloads", "tracks_missing_features"):
        con.execute(f"CREATE TEMP TABLE {name}_rows AS {sql_text(name)}")
    albums = con.execute("""
        WITH known AS (SELECT album_id, count(DISTINCT track_id) AS n FROM (
                 SELECT album_id, track_id FROM tracks UNION ALL SELECT album_id, track_id FROM flatten_album_payloads_rows)
             GROUP BY album_id),
             wanted AS (SELECT album_id, max(year) AS year, max(track_count) AS track_count FROM albums
             WHERE track_count < 23 AND year < 2020 GROUP BY album_id)
        SELECT album_id FROM wanted LEFT JOIN known USING (album_id) WHERE coalesce(n, 0) < track_count
        ORDER BY year DESC, track_count DESC, album_id""").fetchall()
    tracks = con.execute("""
        SELECT DISTINCT track_id FROM tracks_missing_features_rows m WHERE track_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM tracks t WHERE t.track_id = m.track_id AND t.album_id = m.album_id) ORDER BY track_id""").fetchall()
    expected = [(kind, k // size + 1, [i for i, in ids[k:k + size]])
                for kind, ids, size in (("albums", albums, 20), ("features", tracks, 50)) for k in range(0, len(ids), size)]
    found = collection_requests(spark, data_dir(scale)).collect()
    assert sorted(tuple(r) for r in found) == expected and tracks


def test_nothing_missing_gives_no_request(spark, tmp_path):
    for name in ("albums", "tracks", "album_payloads", "feature_payloads"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collection_requests(spark, str(tmp_path)).count() == 0
