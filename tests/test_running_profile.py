"""Merged summaries against the whole table, within the stated errors."""

import pytest
from pyspark.sql import functions as F

from chartwise.plans.running_profile import LISTED, NUMERIC, add_load, merged_profile, running_track_profile
from chartwise.schemas import TRACKS
from tests.conftest import data_dir


@pytest.mark.parametrize("scale, loads", [("sf0.1", 1), ("sf0.01", 5), ("odd", 2)])
def test_bounds_hold_however_the_rows_are_split(spark, scale, loads):
    table = spark.read.parquet(f"{data_dir(scale)}/tracks.parquet").toPandas()
    found = running_track_profile(spark, data_dir(scale), loads=loads).toPandas().set_index("column_name")
    assert sorted(found.index) == sorted(TRACKS.fieldNames())
    for f in TRACKS.fields:
        own, values = found.loc[f.name], table[f.name].dropna()
        assert (own.rows, own.missing) == (len(table), table[f.name].isna().sum())
        assert own.distinct_values == pytest.approx(values.nunique(), rel=0.03)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            if isinstance(f.dataType, NUMERIC):
                assert (values < own[name]).mean() <= q + 0.01 and (values <= own[name]).mean() >= q - 0.01
            else:
                assert own[name] != own[name]
        if isinstance(f.dataType, LISTED):
            shares = values.map(lambda v: str(v).lower() if isinstance(v, bool) else str(int(v)) if isinstance(v, float) else str(v)) \
                .value_counts(normalize=True)
            assert set(shares[shares >= 0.01].index) <= set(own.frequent) <= set(shares[shares >= 0.005].index)
            assert len(own.frequent) == len(set(own.frequent))
        else:
            assert own.frequent is None


def test_a_load_that_runs_again_counts_once(spark, tmp_path):
    rows = spark.range(100).select(F.lit(None).cast("string").alias("a"), F.lit(None).cast("double").alias("b"), "id")
    for name in ("monday", "tuesday", "monday"):
        add_load(rows, name, str(tmp_path))
    found = {r.column_name: r for r in merged_profile(spark, str(tmp_path), rows.schema).collect()}
    assert found["id"].rows == 200 and found["id"].distinct_values == pytest.approx(100, rel=0.03)
    assert found["a"].missing == 200 and found["a"].frequent == [] and found["a"].distinct_values == 0
    assert found["b"].p50 is None and found["b"].frequent is None
