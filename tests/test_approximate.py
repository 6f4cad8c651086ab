"""Approximate answers checked against exact brute-force counts within their stated bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from chartwise.plans import popularity, summaries
from tests.conftest import data_dir


def _exact_interpolated(sorted_values: np.ndarray, q: float) -> float:
    pos = q * (len(sorted_values) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (pos - lo) * (sorted_values[hi] - sorted_values[lo])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_follower_quantiles_within_rank_bound(spark, scale):
    socials = pd.read_parquet(f"{data_dir(scale)}/artist_socials.parquet",
                              columns=["artist_id", "follower_count"])
    per_artist = socials.groupby("artist_id", dropna=False)["follower_count"].max().dropna()
    values = np.sort(per_artist.to_numpy(dtype="float64"))
    population = set(values.tolist())
    rows = popularity.approx_follower_quantiles(spark, data_dir(scale)).collect()
    assert sorted(r.q for r in rows) == [0.85, 0.9, 0.95]
    for r in rows:
        assert r.n == len(values)
        assert r.value in population
        low = _exact_interpolated(values, max(r.q - 0.005, 0.0))
        high = _exact_interpolated(values, min(r.q + 0.005, 1.0))
        assert low <= r.value <= high


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_artists_within_three_percent(spark, scale):
    got = {r.table_name: r.estimate for r in summaries.approx_distinct_artists(spark, data_dir(scale)).collect()}
    assert set(got) == {"albums", "tracks", "artist_socials"}
    for table, estimate in got.items():
        exact = pd.read_parquet(f"{data_dir(scale)}/{table}.parquet", columns=["artist_id"])["artist_id"].nunique()
        assert abs(estimate - exact) <= 0.03 * exact
