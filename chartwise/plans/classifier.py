"""Popularity classifier: does social-account activity predict popularity?

Labelled rows join the collapsed metrics of each social handle to every
artist snapshot with that handle; an artist is popular when its follower
count is above the 90th percentile of the labelled rows. A logistic
regression with an L2 penalty (C = 1, intercept not penalised, features
unscaled) is fitted on a seeded split by artist and evaluated on the rest.

The default features are the six account metrics. The label is a threshold
on the catalogue follower count, so adding that column as a seventh feature
(``WITH_CATALOG``) leaks the label; it is offered only to show the effect.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.quantiles import exact_quantile_value
from chartwise.plans.accounts import collapse_snapshots
from chartwise.plans.artists import with_handle
from chartwise.session import checkpoint_root, materialize
from chartwise.sources.store import content_digest, is_complete
from chartwise.sources.tables import Tables

ACCOUNT_FEATURES = ("tweets", "following", "followers", "likes", "media", "verified")
WITH_CATALOG = (*ACCOUNT_FEATURES, "catalog_follower_ct")
TRAINING_COLUMNS = ("username", "artist_id", "observation_ct", *ACCOUNT_FEATURES,
                    "catalog_follower_ct", "popular")


def labelled_rows(socials: DataFrame, twitter: DataFrame, q: float = 0.9) -> DataFrame:
    """Collapsed account metrics per handle joined to every snapshot with it, labelled."""
    snaps = with_handle(socials).select("username", "artist_id",
                                        F.col("follower_count").alias("catalog_follower_ct"))
    accounts = collapse_snapshots(twitter.where(F.col("username").isNotNull()))
    rows = materialize(accounts.join(snaps, "username").na.drop())
    t = exact_quantile_value(rows, "catalog_follower_ct", q)
    return rows.withColumn("popular", (F.col("catalog_follower_ct") > t).cast("int")).select(
        *TRAINING_COLUMNS)


def popularity_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return labelled_rows(t.artist_socials, t.twitter)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of each label value in the labelled set."""
    rows = popularity_training_set(spark, base_dir)
    total = rows.agg(F.count("*")).scalar()
    return (rows.groupBy("popular").agg(F.count("*").alias("rows"))
            .withColumn("share", F.col("rows") / total))


def split_rows(rows: DataFrame, test_share: float = 0.2, seed: int = 0) -> DataFrame:
    """Add ``split``: 'test' or 'train', decided per artist_id.

    Each artist gets a pseudo-random number from a hash of (seed,
    artist_id); the artists whose number is at or below the exact
    ``test_share`` quantile of those numbers form the test side. So all rows
    of one artist share a side, the test side holds ``test_share`` of the
    artists up to rounding, and the same seed gives the same split on any
    cluster layout. Not stratified.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("artist_id")), F.lit(1 << 52)) / float(1 << 52)).alias("_u")
    per_artist = rows.select("artist_id").distinct().select(u)
    cut = exact_quantile_value(per_artist, "_u", test_share)
    return rows.withColumn("split", F.when(u <= cut, F.lit("test")).otherwise(F.lit("train")))


def train_test_split(spark: SparkSession, base_dir: str, test_share: float = 0.2,
                     seed: int = 0) -> DataFrame:
    return split_rows(popularity_training_set(spark, base_dir), test_share, seed)


@dataclass(frozen=True)
class LogisticModel:
    """Intercept and one coefficient for each feature."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *zip(self.features, self.coefficients)]

    def probability(self) -> Column:
        """Probability of class 1, as an expression over the feature columns."""
        margin = F.lit(self.intercept)
        for name, weight in zip(self.features, self.coefficients):
            margin = margin + weight * F.col(name).cast("double")
        return 1 / (1 + F.exp(-margin))


def fit_logistic(rows: DataFrame, features=ACCOUNT_FEATURES, label: str = "popular",
                 c: float = 1.0, tol: float = 1e-11, max_iter: int = 200) -> LogisticModel:
    """Minimise sum(log(1 + exp(-y(w.x + b)))) + ||w||^2 / (2C) over ``rows``.

    Newton steps on columns scaled by their root mean square. A step is one
    aggregation of the loss, its slope and its second derivatives; it is
    halved where the loss grew. The fit ends when the last full step could
    lower the loss by less than ``tol`` of it, and raises if it never does.
    With a single label the intercept alone decides and is infinite.
    """
    k = len(features) + 1
    y = F.col(label).cast("double")
    sizes = rows.agg(F.count("*"), F.sum(y), *[F.sqrt(F.avg(F.col(f).cast("double") ** 2)) for f in features]).first()
    if not sizes[0] or sizes[1] in (0, sizes[0]):
        certain = float("inf") if sizes[0] and sizes[1] else float("-inf")
        return LogisticModel(tuple(features), certain, (0.0,) * len(features))
    scale = np.array([1.0, *(s or 1.0 for s in sizes[2:])])
    penalty = np.array([0.0, *(1 / (c * scale[1:] ** 2))])
    x = rows.select(y.alias("y"), F.array(F.lit(1.0), *[F.col(f) / s for f, s in zip(features, scale[1:])]).alias("x")) \
        .select("y", *[F.col("x")[j].alias(f"x{j}") for j in range(k)])

    def derivatives(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        # An array keeps the numbers out of the generated code, which is then compiled once.
        w = F.array(*[F.lit(float(v)) for v in weights])
        margin = sum((w[j] * F.col(f"x{j}") for j in range(1, k)), w[0])
        at = x.withColumn("m", margin).withColumn("p", 1 / (1 + F.exp(-F.col("m"))))
        m, p = F.col("m"), F.col("p")
        loss = F.greatest(m, F.lit(0.0)) - F.col("y") * m + F.log1p(F.exp(-F.abs(m)))
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        sums = at.agg(F.sum(loss), *[F.sum((p - F.col("y")) * F.col(f"x{j}")) for j in range(k)],
                      *[F.sum(p * (1 - p) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).first()
        second = np.diag(penalty)
        for (i, j), value in zip(pairs, sums[1 + k:]):
            second[i, j] += value
            second[j, i] = second[i, j]
        return (sums[0] + (penalty * weights ** 2).sum() / 2, np.array(sums[1:1 + k]) + penalty * weights, second)

    weights, step, best = np.zeros(k), np.zeros(k), np.inf
    for _ in range(max_iter):
        loss, slope, second = derivatives(weights + step)
        if loss > best * (1 + 1e-12):
            step = step / 2
            continue
        weights, best = weights + step, loss
        step = -np.linalg.solve(second + 1e-14 * np.trace(second) * np.eye(k), slope)
        if -slope @ step <= tol * max(best, 1.0):
            weights = (weights + step) / scale
            return LogisticModel(tuple(features), float(weights[0]), tuple(map(float, weights[1:])))
    raise RuntimeError(f"logistic regression did not converge in {max_iter} steps")


def fit_popularity_model(spark: SparkSession, base_dir: str, features=ACCOUNT_FEATURES) -> DataFrame:
    """Coefficients of the popularity model fitted on all labelled rows."""
    model = fit_logistic(materialize(popularity_training_set(spark, base_dir)), features)
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def score(model: LogisticModel, rows: DataFrame) -> DataFrame:
    """Probability of class 1 and the hard prediction (probability > 0.5)."""
    p = model.probability()
    return rows.select("artist_id", "username", "popular", p.alias("probability"), (p > 0.5).cast("int").alias("predicted"))


def _trained(spark: SparkSession, base_dir: str, features, test_share: float, seed: int,
             model_dir: str | None) -> tuple[DataFrame, LogisticModel]:
    """The split labelled rows and the model fitted on their training side.

    A model is saved in a folder named by its features and by the digest of
    the split rows themselves, so it is used again for equal rows only.
    """
    # Materialised: fitting, scoring and evaluation all read the split rows.
    rows = materialize(split_rows(popularity_training_set(spark, base_dir), test_share, seed))
    model_dir = model_dir or f"{checkpoint_root(spark)}/chartwise/popularity_model"
    path = f"{model_dir}/{'-'.join(features)}-{content_digest(rows)}"
    if is_complete(spark, path):
        saved = {r.term: r.coefficient for r in spark.read.parquet(path).collect()}
        return rows, LogisticModel(tuple(features), saved["intercept"], tuple(saved[f] for f in features))
    model = fit_logistic(rows.where(F.col("split") == "train"), features)
    spark.createDataFrame(model.terms(), "term string, coefficient double").coalesce(1).write.mode("overwrite").parquet(path)
    return rows, model


def classifier_predictions(spark: SparkSession, base_dir: str, features=ACCOUNT_FEATURES,
                           test_share: float = 0.2, seed: int = 0,
                           model_dir: str | None = None) -> DataFrame:
    """Held-out rows scored by the model fitted on the training rows."""
    rows, model = _trained(spark, base_dir, features, test_share, seed, model_dir)
    return score(model, rows.where(F.col("split") == "test"))


CELLS = ((1, "TN", 0, 0), (2, "FP", 0, 1), (3, "FN", 1, 0), (4, "TP", 1, 1))


def confusion_cells(predictions: DataFrame) -> DataFrame:
    """Four cells TN, FP, FN, TP with counts and shares of all rows."""
    spark = predictions.sparkSession
    counts = predictions.groupBy("popular", "predicted").agg(F.count("*").alias("count"))
    total = predictions.agg(F.count("*")).scalar()
    cells = spark.createDataFrame(list(CELLS), "cell_order int, cell string, popular int, predicted int")
    share = F.col("count") / total
    return (cells.join(F.broadcast(counts), ["popular", "predicted"], "left")
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
            .select("cell_order", "cell", "count", share.alias("share"),
                    F.format_string("%.2f%%", F.bround(share * 100, 2)).alias("share_text"))
            .orderBy("cell_order"))


def confusion_matrix(spark: SparkSession, base_dir: str, features=ACCOUNT_FEATURES) -> DataFrame:
    return confusion_cells(classifier_predictions(spark, base_dir, features))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")


def _confusion_aggs(is_row=None) -> list:
    actual, pred = F.col("popular"), F.col("predicted")
    is_row = F.lit(True) if is_row is None else is_row
    return [F.count_if(is_row & c).alias(name) for name, c in (
        ("tp1", (actual == 1) & (pred == 1)), ("tp0", (actual == 0) & (pred == 0)),
        ("pred1", pred == 1), ("pred0", pred == 0), ("act1", actual == 1), ("act0", actual == 0))]


def _class_scores(k: str):
    p = _ratio(F.col(f"tp{k}"), F.col(f"pred{k}"))
    r = _ratio(F.col(f"tp{k}"), F.col(f"act{k}"))
    return p, r, _ratio(2 * p * r, p + r)


def report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted means.

    One aggregation counts the confusion cells; every ratio is derived from
    those counts, with 0 where a ratio is undefined.
    """
    agg = predictions.agg(*_confusion_aggs())
    scores = {k: _class_scores(k) for k in ("0", "1")}
    support = F.col("act0") + F.col("act1")
    rows = [F.struct(F.lit(k).alias("label"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                     F.col(f"act{k}").cast("long").alias("support")) for k, (p, r, f1) in scores.items()]
    macro = [(scores["0"][i] + scores["1"][i]) / 2 for i in range(3)]
    weighted = [_ratio(scores["0"][i] * F.col("act0") + scores["1"][i] * F.col("act1"), support)
                for i in range(3)]
    for label, vals in (("macro avg", macro), ("weighted avg", weighted)):
        rows.append(F.struct(F.lit(label).alias("label"), vals[0].alias("precision"),
                             vals[1].alias("recall"), vals[2].alias("f1"),
                             support.cast("long").alias("support")))
    return agg.select(F.inline(F.array(*rows)))


def classification_report(spark: SparkSession, base_dir: str, features=ACCOUNT_FEATURES) -> DataFrame:
    return report(classifier_predictions(spark, base_dir, features))


def errors(predictions: DataFrame) -> DataFrame:
    """rows, accuracy, and mean absolute and squared error of hard predictions."""
    d = (F.col("popular") - F.col("predicted")).cast("double")
    return predictions.agg(F.count("*").alias("rows"),
                           F.avg((F.col("popular") == F.col("predicted")).cast("double")).alias("accuracy"),
                           F.avg(F.abs(d)).alias("mae"), F.avg(d * d).alias("mse"))


def prediction_errors(spark: SparkSession, base_dir: str, features=ACCOUNT_FEATURES) -> DataFrame:
    return errors(classifier_predictions(spark, base_dir, features))


def popularity_classifier(spark: SparkSession, base_dir: str, features=ACCOUNT_FEATURES,
                          test_share: float = 0.2, seed: int = 0,
                          model_dir: str | None = None) -> DataFrame:
    """Train on the training split, evaluate on the test split; one row per metric.

    Metrics: accuracy, precision, recall and F1 of each class (0 where
    undefined), test_rows and train_rows, all from one aggregation over the
    scored rows. The fitted model is saved under ``model_dir`` (default: a new
    folder under the session's checkpoint folder) for later scoring.
    """
    rows, model = _trained(spark, base_dir, features, test_share, seed, model_dir)
    scored = rows.select("popular", "split", (model.probability() > 0.5).cast("int").alias("predicted"))
    is_test = F.col("split") == "test"
    agg = scored.agg(*_confusion_aggs(is_test),
                     F.count_if(is_test).alias("test_rows"), F.count_if(~is_test).alias("train_rows"))
    metrics = [("accuracy", _ratio(F.col("tp0") + F.col("tp1"), F.col("test_rows")))]
    for k in ("1", "0"):
        pr, rc, f1 = _class_scores(k)
        metrics += [(f"precision_{k}", pr), (f"recall_{k}", rc), (f"f1_{k}", f1)]
    metrics += [("test_rows", F.col("test_rows")), ("train_rows", F.col("train_rows"))]
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), v.cast("double").alias("value")) for name, v in metrics])))
