"""Popularity classifier: labelled rows against SQL, the fit against a Newton
solution of the same objective, and the evaluation tables on known predictions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise.plans import classifier as c
from tests.conftest import data_dir


def newton_logistic(x, y, c_=1.0, tol=1e-13):
    """Newton solution of the L2 (C = c_) logistic objective, intercept unpenalised."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xa.shape[1])
    pen = np.r_[0.0, np.ones(xa.shape[1] - 1)] / c_
    for _ in range(100):
        p = 1 / (1 + np.exp(-(xa @ w)))
        g = xa.T @ (p - y) + pen * w
        h = (xa * (p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        step = np.linalg.solve(h, g)
        w -= step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(w))):
            break
    return w


def test_fit_matches_newton(spark):
    rows = c.popularity_training_set(spark, data_dir("sf0.01")).toPandas()
    feats = list(c.ACCOUNT_FEATURES)
    expected = newton_logistic(rows[feats].astype(float).values, rows.popular.astype(float).values)
    got = {r.term: r.coefficient for r in c.fit_popularity_model(spark, data_dir("sf0.01")).collect()}
    values = np.array([got["intercept"]] + [got[f] for f in feats])
    assert np.allclose(values, expected, rtol=1e-4, atol=0)


def test_split_is_by_artist_and_repeatable(spark):
    a = c.train_test_split(spark, data_dir("sf0.01"))
    per_artist = a.groupBy("artist_id").agg(F.count_distinct("split").alias("k"))
    assert per_artist.where("k > 1").count() == 0
    b = c.split_rows(c.popularity_training_set(spark, data_dir("sf0.01")).repartition(3))
    assert a.exceptAll(b).count() == 0
    # On many artists the test share of artists is close to 0.2.
    ids = spark.range(20000).select(F.concat(F.lit("a"), F.col("id").cast("string")).alias("artist_id"))
    share = c.split_rows(ids).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.02


def test_evaluation_tables_on_known_predictions(spark):
    preds = spark.createDataFrame([(0, 0), (0, 0), (0, 0), (1, 0)], "popular int, predicted int")
    cm = {r.cell: r for r in c.confusion_cells(preds).collect()}
    assert [cm[k]["count"] for k in ("TN", "FP", "FN", "TP")] == [3, 0, 1, 0]
    assert cm["TN"].share_text == "75.00%" and cm["FP"].share_text == "0.00%"
    rep = {r.label: r for r in c.report(preds).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].recall == 0.0 and rep["1"].support == 1
    assert rep["0"].precision == 0.75 and rep["0"].recall == 1.0
    assert rep["weighted avg"].support == 4
    err = c.errors(preds).first()
    assert err.accuracy == 0.75 and err.mae == err.mse == 0.25


def test_share_text_rounds_half_to_even(spark):
    preds = spark.createDataFrame([(0, 0)] * 31 + [(1, 1)], "popular int, predicted int")
    cm = {r.cell: r.share_text for r in c.confusion_cells(preds).collect()}
    assert cm["TP"] == "3.12%"


def test_classifier_laws(spark, tmp_path):
    out = {r.metric: r.value for r in c.popularity_classifier(
        spark, data_dir("sf0.01"), model_dir=str(tmp_path / "m")).collect()}
    rows = c.popularity_training_set(spark, data_dir("sf0.01")).count()
    assert out["test_rows"] + out["train_rows"] == rows
    preds = c.classifier_predictions(spark, data_dir("sf0.01"), model_dir=str(tmp_path / "m2"))
    p = preds.toPandas()
    assert ((p.probability > 0.5).astype(int) == p.predicted).all()
    assert p.probability.between(0, 1).all()
    assert len(p) == out["test_rows"]
    assert abs((p.popular == p.predicted).mean() - out["accuracy"]) < 1e-12
    majority = max((p.popular == 0).mean(), (p.popular == 1).mean())
    assert out["accuracy"] >= majority - 0.01
