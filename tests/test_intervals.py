"""Bootstrap intervals against resamples drawn in numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise.operators.bootstrap import correlation_intervals, poisson_weights
from chartwise.plans import influence
from tests.conftest import data_dir


def shares_outside(x, y, low, high, resamples=4000):
    draw = np.random.default_rng(7)
    r = np.array([np.corrcoef(x[i], y[i])[0, 1] for i in (draw.integers(0, len(x), len(x)) for _ in range(resamples))])
    return (r < low).mean(), (r > high).mean()


@pytest.mark.parametrize("noise", [0.1, 1.0, 20.0])
def test_tails_hold_the_stated_share_of_resamples(spark, noise):
    draw = np.random.default_rng(1)
    x = draw.lognormal(3, 1.5, 400)
    y = x + noise * draw.normal(size=400) * x.std()
    rows = [(k, float(a), float(b), None, 1.0) for k, (a, b) in enumerate(zip(x, y))] + [(900, None, 5.0, None, 1.0)]
    table = spark.createDataFrame(rows, "id long, x double, y double, gone double, same double")
    found = {r.measure: r for r in correlation_intervals(table, ["x", "gone", "same"], "y", F.xxhash64("id")).collect()}
    assert found["x"].n == 400 and found["x"].r == pytest.approx(np.corrcoef(x, y)[0, 1])
    for share in shares_outside(x, y, found["x"].low, found["x"].high):
        assert 0.01 <= share <= 0.04
    assert found["gone"].n == 0
    assert all(v is None for m in ("gone", "same") for v in (found[m].r, found[m].low, found[m].high))


def test_weights_are_poisson_and_differ_between_resamples():
    w = poisson_weights(np.arange(3000, dtype=np.uint64), 500)
    assert abs(w.mean() - 1) < 0.005 and abs(w.var() - 1) < 0.01 and w.max() >= 5
    assert abs(np.corrcoef(w[:, 0], w[:, 1])[0, 1]) < 0.06 and abs(np.corrcoef(w[0], w[1])[0, 1]) < 0.15


def test_intervals_of_the_tables_repeat_on_another_layout(spark):
    found = influence.influence_intervals(spark, data_dir("sf0.01")).orderBy("measure").collect()
    matrix = {r.col_a: r for q in (influence.social_influence, influence.audio_influence)
              for r in q(spark, data_dir("sf0.01")).where("col_b = 'follower_count' and col_a != 'follower_count'").collect()}
    assert len(found) == 16
    for r in found:
        assert (r.n, r.r) == (matrix[r.measure].n, pytest.approx(matrix[r.measure].r)) and -1 <= r.low <= r.high <= 1
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = influence.influence_intervals(spark, data_dir("sf0.01")).orderBy("measure").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.low, r.high) for r in again] == [pytest.approx((r.low, r.high), abs=1e-9) for r in found]
