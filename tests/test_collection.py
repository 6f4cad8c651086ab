"""Collection job: response parsing against SQL, and the laws of the stored table."""

import pytest
from pyspark.sql import functions as F

from chartwise.plans import collection
from chartwise.schemas import TRACK_KEY, TRACKS
from tests.conftest import check_against_sql, data_dir, duck, rows_of

WITH_SQL = ["select_albums", "flatten_album_payloads", "parse_feature_payloads", "quarantine_bad_payloads",
            "tracks_missing_features", "collection_batch_report", "albums_row_range", "export_tracks_json"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, name, scale):
    check_against_sql(getattr(collection, name)(spark, data_dir(scale)), name, scale)


def _key_rows(df):
    return df.select(*TRACK_KEY)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_keeps_one_input_row_per_key(spark, tmp_path, scale):
    out = collection.dedupe_tracks_table(spark, data_dir(scale), str(tmp_path / "store"))
    src = spark.read.schema(TRACKS).parquet(f"{data_dir(scale)}/tracks.parquet")
    assert out.count() == src.select(*TRACK_KEY).distinct().count()
    assert out.groupBy(*TRACK_KEY).count().where("count > 1").count() == 0
    assert out.exceptAll(src).count() == 0
    again = collection.dedupe_tracks_table(spark, data_dir(scale), str(tmp_path / "store"))
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_laws(spark, tmp_path, scale):
    store = str(tmp_path / "store")
    out = collection.ingest_tracks(spark, data_dir(scale), store)
    assert out.columns == [f.name for f in TRACKS.fields]
    assert out.groupBy(*TRACK_KEY).count().where("count > 1").count() == 0
    # The key set is the stored keys plus the keys of tracks that have features.
    con = duck(scale)
    sql = open(collection.__file__.replace("collection.py", "flatten_album_payloads.sql")).read()
    feats = open(collection.__file__.replace("collection.py", "parse_feature_payloads.sql")).read()
    con.execute(f"CREATE VIEW flat AS {sql.split(chr(10), 1)[1]}")
    con.execute(f"CREATE VIEW feats AS {feats.split(chr(10), 1)[1]}")
    expected = con.execute("""
        SELECT DISTINCT track_id, album_id, artist_id FROM tracks
        UNION SELECT DISTINCT track_id, album_id, artist_id FROM flat
        WHERE track_id IN (SELECT track_id FROM feats)""").fetchall()
    assert sorted(rows_of(_key_rows(out)), key=str) == sorted(expected, key=str)
    # Every row equals a stored row or a new row.
    new = collection.new_tracks(spark.read.parquet(f"{data_dir(scale)}/album_payloads.parquet"),
                                spark.read.parquet(f"{data_dir(scale)}/feature_payloads.parquet"))
    src = spark.read.schema(TRACKS).parquet(f"{data_dir(scale)}/tracks.parquet")
    assert out.exceptAll(src.unionByName(new)).count() == 0
    # A second run on the same inputs changes nothing.
    again = collection.ingest_tracks(spark, data_dir(scale), store)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_parsed_rows_are_not_broadcast(spark):
    # The files of the responses are small enough for a broadcast, the rows in them may not be.
    responses = [spark.read.parquet(f"{data_dir()}/{name}_payloads.parquet") for name in ("album", "feature")]
    for df in (collection.new_tracks(*responses), collection.missing_features(*responses)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fetched_albums_are_not_broadcast(spark, tmp_path):
    backlog = collection.collection_backlog(spark, data_dir(), str(tmp_path / "store"))
    assert "SortMergeJoin" in backlog._jdf.queryExecution().executedPlan().toString()


def test_flatten_edge_cases(spark):
    # Made-up responses: a null album, one without tracks, one with two
    # artists, one with no artists, and a truncated body.
    bodies = [
        '{"albums":[null,{"id":"a1","artists":[{"id":"x","name":"X"}]},'
        '{"id":"a2","artists":[{"id":"p","name":"P"},{"id":"q","name":"Q"}],'
        '"tracks":{"items":[{"id":"t1","name":" Tab\\there ","duration_ms":5,"explicit":true}]}},'
        '{"id":"a3","artists":[],"tracks":{"items":[{"id":"t2"}]}}]}',
        '{"albums":[{"id":"a4","tracks":{"items":[{"id":"t3"}]}}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "batch_id long, payload string") \
        .withColumn("fetched_at", F.current_timestamp())
    from chartwise.functions.payloads import album_tracks
    rows = {r.track_id: r for r in album_tracks(df).collect()}
    assert set(rows) == {"t1", "t2"}
    assert rows["t1"].artist_id == "p" and rows["t1"].track_name == " Tab\there "
    assert rows["t1"].duration_ms == 5 and rows["t1"].explicit is True and rows["t1"].isrc is None
    assert rows["t2"].artist_id is None


def test_json_records_round_trip(spark):
    from chartwise.functions.payloads import json_as_rows, rows_as_json

    tracks = spark.read.schema(TRACKS).parquet(f"{data_dir('odd')}/tracks.parquet")
    back = json_as_rows(rows_as_json(tracks), "json", TRACKS)
    assert back.exceptAll(tracks).count() == 0 and tracks.exceptAll(back).count() == 0
