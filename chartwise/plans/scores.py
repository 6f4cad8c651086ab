"""Every artist's chance of being popular, from models that never saw that artist."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.quantiles import exact_quantiles
from chartwise.plans.popularity import artist_profile, popular_artists
from chartwise.session import materialize, work_dir

FOLDS = 5
#: Counts grow by factors, so their logarithms are used; the rest is taken as it is.
COUNTS = ("account_followers", "total_tracks", "track_rows")
SOUND = ("danceability", "energy", "valence", "tempo")


def with_fold(artists: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add ``fold``, 1 to ``folds``: equal parts of the artists in the order of a seeded hash."""
    dice = F.pmod(F.xxhash64(F.lit(seed), F.col("artist_id")), F.lit(1 << 52)) / float(1 << 52)
    thrown = artists.withColumn("dice", dice)
    cuts = exact_quantiles(thrown, "dice", [k / folds for k in range(1, folds)]).select("value").collect()
    fold = sum([(F.col("dice") > c.value).cast("int") for c in cuts], F.lit(1))
    return thrown.withColumn("fold", fold).drop("dice")


def features() -> Column:
    """What the models read of an artist_profile row; an unknown value is 0 beside a mark that it is unknown."""
    known = [F.log1p(F.greatest(c, F.lit(0)).cast("double")) for c in COUNTS] + [F.col(c) for c in SOUND]
    marks = [F.col(c).isNull().cast("double") for c in ("handle", "account_followers", "total_tracks", "danceability")]
    return array_to_vector(F.array(*[F.coalesce(c, F.lit(0.0)) for c in known], *marks))


def cross_scores(rows: DataFrame, folds: int, model_dir: str) -> DataFrame:
    """Add ``probability`` of popular = 1 to rows with ``fold``, ``popular`` and ``features``.

    The model of a fold is fitted on all other folds and saved as ``<model_dir>/fold-<number>``.
    """
    scored = None
    for fold in range(1, folds + 1):
        others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        seen = {r.popular for r in others.select("popular").distinct().collect()}
        if len(seen) == 2:
            model = LogisticRegression(featuresCol="features", labelCol="popular", regParam=1e-4, maxIter=50).fit(others)
            model.write().overwrite().save(f"{model_dir}/fold-{fold}")
            own = score(own, model)
        else:  # nothing to tell apart: the only label seen is certain
            own = own.withColumn("probability", F.lit(float(max(seen, default=0))))
        scored = own if scored is None else scored.unionByName(own)
    return scored


def score(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the model's probability of popular = 1."""
    scored = model.setProbabilityCol("_p").setRawPredictionCol("").setPredictionCol("").transform(rows)
    return scored.withColumn("probability", vector_to_array("_p")[1]).drop("_p")


def popularity_scores(spark: SparkSession, base_dir: str, folds: int = FOLDS, seed: int = 0,
                      model_dir: str | None = None) -> DataFrame:
    """Score each artist with known followers by a model fitted on the other folds.

    The models see accounts, catalogue and sound, any of which may be unknown,
    and never the follower count. They are saved under ``model_dir``.
    """
    popular = popular_artists(spark, base_dir).select("artist_id", F.lit(1).alias("popular"))
    artists = (artist_profile(spark, base_dir).where(F.col("follower_count").isNotNull()).join(popular, "artist_id", "left")
               .select("artist_id", F.coalesce("popular", F.lit(0)).alias("popular"), features().alias("features")))
    rows = materialize(with_fold(materialize(artists), folds, seed))
    model_dir = model_dir or work_dir(spark, "popularity_scores")
    return cross_scores(rows, folds, model_dir).select("artist_id", "popular", "fold", "probability")
