"""Inputs that once slipped through: late files, odd JSON, odd digits, other data for a saved model."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise.functions.payloads import is_readable
from chartwise.plans import classifier, collection, influence, loading, summaries
from chartwise.plans.accounts import parse_count
from chartwise.sources.store import VersionedTable
from chartwise.streaming import counts, progress
from tests.conftest import data_dir


def test_an_old_file_that_lands_late_is_counted(spark, tmp_path):
    albums, folder = spark.read.parquet(f"{data_dir()}/albums.parquet"), tmp_path / "t" / "albums.parquet"
    albums.limit(200).coalesce(1).write.parquet(str(folder))
    counts.stream_album_year_counts(spark, str(tmp_path / "t"), str(tmp_path / "out"))
    before = set(folder.iterdir())
    albums.limit(100).coalesce(1).write.mode("append").parquet(str(folder))
    month_ago = time.time() - 30 * 86400
    for file in set(folder.iterdir()) - before:
        os.utime(file, (month_ago, month_ago))
    rows = counts.stream_album_year_counts(spark, str(tmp_path / "t"), str(tmp_path / "out")).agg(F.sum("rows")).first()[0]
    assert rows == 300


def test_version_numbers_of_any_length(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"))
    for version in (999_999, 1_000_000):
        table.write_version(version, spark.range(version, version + 1))
    assert table.read().first()[0] == 1_000_000


# Response bodies made up for this test.
@pytest.mark.parametrize("body, good", [
    ('{"albums":[]}', True), (' {"albums": [null]} \n', True), ('{"albums":[],"albums":[1]}', True),
    ('{"albums":[]} oops', False), ('{"albums":[]}{"albums":[]}', False), ('{"albums":[]},1', False),
    ('{"albums":[]', False), ("", False), ('{"albums":{}}', False), ('[{"albums":[]}]', False)])
def test_only_one_whole_json_value_is_readable(spark, body, good):
    assert spark.createDataFrame([(body,)], "payload string").select(is_readable("payload", "albums")).first()[0] is good


def test_counts_are_digits_only(spark):
    rows = spark.createDataFrame([("123",), ("123\n",), ("\n1",), ("1 2",), ("",), ("٣",), (None,)], "t string")
    assert [r[0] for r in rows.select(parse_count("t")).collect()] == [123] + [None] * 6


def test_staging_copies_once_and_again_when_rows_change(spark, tmp_path):
    base, stage = tmp_path / "t", tmp_path / "stage"
    for name in loading.STAGED:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(str(base / f"{name}.parquet"))
    loading.stage_datasets(spark, str(base), str(stage)).collect()
    first = {p: p.stat().st_mtime_ns for p in stage.glob("*/_SUCCESS")}
    loading.stage_datasets(spark, str(base), str(stage)).collect()
    assert {p: p.stat().st_mtime_ns for p in stage.glob("*/_SUCCESS")} == first and len(first) == 3
    spark.read.parquet(f"{data_dir('sf0.001')}/albums.parquet").limit(5).write.mode("append").parquet(str(base / "albums.parquet"))
    copied = {r.table_name: r.rows for r in loading.stage_datasets(spark, str(base), str(stage)).collect()}
    assert copied["albums"] == spark.read.parquet(str(base / "albums.parquet")).count()
    assert len(list(stage.glob("*/_SUCCESS"))) == 4


@pytest.mark.parametrize("features", [classifier.ACCOUNT_FEATURES, classifier.WITH_CATALOG], ids=["six", "seven"])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_the_fit_reaches_the_minimum(spark, scale, features):
    rows = classifier.popularity_training_set(spark, data_dir(scale)).toPandas()
    x, y = rows[list(features)].to_numpy(float), rows["popular"].to_numpy(float)
    found = dict(classifier.fit_logistic(spark.createDataFrame(rows), features).terms())
    weights = np.array([found["intercept"], *(found[f] for f in features)])
    margin = weights[0] + x @ weights[1:]
    error = 1 / (1 + np.exp(-margin)) - y
    # At the minimum every slope vanishes, next to the sizes of what it sums.
    assert abs(error.sum()) <= 1e-5 * np.abs(error).sum() + 1e-7
    slopes = x.T @ error + weights[1:]
    assert (np.abs(slopes) <= 1e-5 * (np.abs(x).T @ np.abs(error)) + 1e-5).all()


def test_a_saved_model_is_not_used_for_other_rows(spark, tmp_path):
    models = str(tmp_path / "m")
    one = classifier._trained(spark, data_dir("sf0.001"), classifier.ACCOUNT_FEATURES, 0.2, 0, models)[1]
    two = classifier._trained(spark, data_dir("sf0.01"), classifier.ACCOUNT_FEATURES, 0.2, 0, models)[1]
    again = classifier._trained(spark, data_dir("sf0.001"), classifier.ACCOUNT_FEATURES, 0.2, 0, models)[1]
    other_seed = classifier._trained(spark, data_dir("sf0.001"), classifier.ACCOUNT_FEATURES, 0.2, 1, models)[1]
    assert one == again and one != two and one != other_seed


def test_scans_leave_unused_text_columns_out(spark):
    from chartwise.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.001"))
    plan = influence.linked_accounts(t.artist_socials, t.twitter)._jdf.queryExecution().executedPlan().toString()
    assert "bio" not in plan and "background_image" not in plan and "instagram" not in plan


def test_selected_albums_are_the_first_of_the_whole_order(spark):
    everything = collection.select_albums(spark, data_dir()).orderBy("rank").collect()
    assert [r.rank for r in everything] == list(range(1, len(everything) + 1))
    key = [(-r.year, -r.track_count, r.album_id) for r in everything]
    assert key == sorted(key)
    some = collection.select_albums(spark, data_dir(), limit=137).orderBy("rank").collect()
    assert some == everything[:137]


def test_exact_quantiles_of_distinct_skewed_and_huge_values(spark):
    from chartwise.operators.quantiles import exact_quantiles, exact_quantiles_by_column

    draw = np.random.default_rng(1)
    values = np.concatenate([draw.lognormal(3, 4, 40_000), np.full(15_000, 7.0), [-1e308, 1e308]])
    df = spark.createDataFrame([(float(v), -float(v)) for v in values], "a double, b double")
    probs = [0.0, 0.001, 0.25, 0.5, 0.9, 0.9999, 1.0]
    for column, sign in (("a", 1), ("b", -1)):
        found = {r.q: r.value for r in exact_quantiles(df, column, probs).collect()}
        assert found == pytest.approx(dict(zip(probs, np.quantile(sign * values, probs))), rel=1e-12)
    both = {(r.column_name, r.q): r.value for r in exact_quantiles_by_column(df, ["a", "b"], probs).collect()}
    assert both[("a", 0.9)] == pytest.approx(np.quantile(values, 0.9), rel=1e-12)
    assert both[("b", 0.25)] == pytest.approx(np.quantile(-values, 0.25), rel=1e-12)


@pytest.mark.parametrize("value, kind", [(2.0 ** 63, "DOUBLE"), (-(2.0 ** 63), "BIGINT"), (2.0 ** 53, "BIGINT"), (-1e30, "DOUBLE")])
def test_whole_numbers_beyond_64_bits_stay_double(spark, value, kind):
    table = spark.createDataFrame([(value,), (float("nan"),), (None,)], "x double")
    assert summaries.inferred_types(table, "t").first().inferred_type == kind


def test_a_stream_reads_bodies_that_repeat_a_key(spark, tmp_path):
    own = spark.newSession()
    own.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    own.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [(1, '{"albums":[],"albums":[null]}'), (2, '{"albums":[]')]  # made up for this test
    own.createDataFrame(rows, "batch_id long, payload string").withColumn("fetched_at", F.lit("2020-05-01").cast("timestamp")) \
        .write.parquet(str(tmp_path / "t" / "album_payloads.parquet"))
    day = progress.stream_collection_progress(own, str(tmp_path / "t"), str(tmp_path / "out")).first()
    assert (day.responses, day.unreadable) == (2, 1)
