"""Rank correlations and cross-fitted scores against pandas and their own rules."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from chartwise.operators.ranks import mean_rank, with_position
from chartwise.plans import popularity
from chartwise.plans.drivers import DRIVERS, driver_table, popularity_drivers
from chartwise.plans.scores import popularity_scores
from tests.conftest import check_against_sql, data_dir


def test_ranks_equal_pandas_with_a_value_on_most_rows(spark):
    draw = np.random.default_rng(3)
    frames = [pd.DataFrame({"g": g, "v": v}) for g, v in (
        ("ties", draw.integers(0, 9, 3000).astype(float)), ("hot", np.where(draw.random(3000) < 0.7, 5.0, draw.normal(5, 3, 3000))),
        ("one", np.array([2.0])), ("same", np.full(200, -1.5)), ("spread", draw.lognormal(0, 9, 5000)))]
    rows = pd.concat(frames, ignore_index=True)
    rows["id"] = range(len(rows))
    found = with_position(spark.createDataFrame(rows), ["g"], "v", "r").select("id", mean_rank("r").alias("rank")).toPandas()
    assert found.sort_values("id")["rank"].tolist() == rows.groupby("g").v.rank().tolist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drivers_equal_pandas(spark, scale):
    table = driver_table(spark, data_dir(scale)).toPandas()
    found = popularity_drivers(spark, data_dir(scale)).toPandas().set_index("driver")
    assert sorted(found.index) == sorted(DRIVERS)
    for d in DRIVERS:
        known = table[table[d].notna()]
        assert found.n[d] == len(known)
        assert found.rank_r[d] == pytest.approx(known[d].rank().corr(known.follower_count.rank()), abs=1e-9)
        assert found.median_popular[d] == pytest.approx(known[d][known.popular].median(), nan_ok=True)
        assert found.median_other[d] == pytest.approx(known[d][~known.popular].median(), nan_ok=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drivers_match_sql(spark, scale):
    check_against_sql(popularity_drivers(spark, data_dir(scale)), "popularity_drivers", scale)


def wins(score: np.ndarray, popular: np.ndarray) -> float:
    """How often a popular artist's score beats another's; ties count half."""
    ranks = pd.Series(score).rank().to_numpy()
    n = popular.sum()
    return (ranks[popular].sum() - n * (n + 1) / 2) / (n * (~popular).sum())


def test_scores_of_unseen_artists(spark, tmp_path):
    profile = popularity.artist_profile(spark, data_dir("sf0.1")).where("follower_count is not null").toPandas()
    found = popularity_scores(spark, data_dir("sf0.1"), model_dir=str(tmp_path)).toPandas()
    assert len(profile) >= 2000 and sorted(found.artist_id) == sorted(profile.artist_id)
    popular = {r.artist_id for r in popularity.popular_artists(spark, data_dir("sf0.1")).collect()}
    assert set(found.artist_id[found.popular == 1]) == popular
    assert found.probability.between(0, 1).all()
    assert (found.fold.value_counts(normalize=True) - 0.2).abs().max() <= 0.001 and set(found.fold) == {1, 2, 3, 4, 5}
    assert abs(found.probability.mean() - found.popular.mean()) <= 0.02
    linked = found.merge(profile[profile.account_followers.notna()], on="artist_id")
    y = linked.popular.to_numpy() == 1
    assert wins(linked.probability.to_numpy(), y) >= wins(linked.account_followers.to_numpy(float), y) - 0.02
    assert len(LogisticRegressionModel.load(f"{tmp_path}/fold-3").coefficients) == 11


def test_scores_of_odd_rows_and_of_none(spark, tmp_path):
    found = popularity_scores(spark, data_dir("odd")).toPandas()
    assert found.artist_id.is_unique and found.probability.between(0, 1).all()
    for name in ("artist_socials", "twitter", "albums", "tracks"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert popularity_scores(spark, str(tmp_path)).count() == 0
    assert popularity_drivers(spark, str(tmp_path)).where((F.col("n") == 0) & F.col("rank_r").isNull()).count() == len(DRIVERS)
