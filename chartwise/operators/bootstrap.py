"""Bootstrap intervals of correlations in one pass over the rows.

Resampling n rows with replacement gives each row a nearly independent
Poisson(1) weight. The weight of a row in resample b follows from a hash of
its key and b, so each task weighs its own rows, the resamples never exist as
tables, and the result is the same on any cluster layout. A resample is six
sums for each measure, which add up over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.operators.stats import correlation_matrix

RESAMPLES = 2000
#: Rows that are weighed together.
ROWS = 2000
_SUMS = ("w", "x", "y", "xx", "yy", "xy")


def poisson_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """Poisson(1) weight of every key (row) in every resample (column)."""
    h = keys.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    dice = (h >> np.uint64(32)).astype(np.float32) / np.float32(1 << 32)
    chances = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))
    return np.searchsorted(chances.astype(np.float32), dice.ravel(), "right").reshape(dice.shape).astype(float)


def correlation_intervals(df: DataFrame, measures: Sequence[str], target: str, key: Column, share: float = 0.95,
                          resamples: int = RESAMPLES) -> DataFrame:
    """Per measure its correlation with ``target`` and a bootstrap interval that holds ``share`` of the resamples.

    ``key`` is a 64-bit number that differs between rows. A row without the
    measure or the target is not part of that measure. Columns: measure, n, r,
    low, high; the last three are null where the correlation is not defined.
    ``df`` is read three times, so pass a stored table.
    """
    columns = [target, *measures]
    known = correlation_matrix(df, columns).where((F.col("col_b") == target) & (F.col("col_a") != target)).select(
        F.col("col_a").alias("measure"), "n", "r")
    # Values near 0 and of size 1 lose nothing in the sums of their squares.
    stats = df.agg(*[f(c) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    values = [((F.col(c) - (stats[2 * k] or 0.0)) / (stats[2 * k + 1] or 1.0)).cast("double").alias(c) for k, c in enumerate(columns)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((resamples, len(measures), len(_SUMS)))
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                y, *xs = (batch[c].to_numpy(zero_copy_only=False) for c in columns)
                weights = poisson_weights(batch["_key"].to_numpy().view(np.uint64), resamples)
                for m, x in enumerate(xs):
                    both = np.isfinite(x) & np.isfinite(y)
                    a, b = np.where(both, x, 0.0), np.where(both, y, 0.0)
                    totals[:, m] += weights.T @ np.stack([both, a, b, a * a, b * b, a * b], axis=1)
        yield pa.RecordBatch.from_pydict({
            "measure": np.tile(np.array(measures, object), resamples), "resample": np.repeat(np.arange(resamples), len(measures)),
            **{name: totals[:, :, k].ravel() for k, name in enumerate(_SUMS)}})

    sums = (df.select(*values, key.alias("_key")).mapInArrow(
        weigh, "measure string, resample long, " + ", ".join(f"{s} double" for s in _SUMS))
        .groupBy("measure", "resample").agg(*[F.sum(s).alias(s) for s in _SUMS]))
    w, x, y, xx, yy, xy = (F.col(s) for s in _SUMS)
    spread = (w * xx - x * x, w * yy - y * y)
    # What rounding leaves of a variance of 0 gives no correlation.
    defined = (spread[0] > 1e-12 * w * xx) & (spread[1] > 1e-12 * w * yy)
    r = F.when(defined, (w * xy - x * y) / F.sqrt(spread[0] * spread[1]))
    tail = (1 - share) / 2
    # One number for each resample is left of every measure.
    intervals = sums.select("measure", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("of_resample")).groupBy("measure").agg(
        F.percentile("of_resample", [tail, 1 - tail]).alias("ends"))
    return known.join(intervals, "measure", "left").select(
        "measure", "n", "r", F.when(F.col("r").isNotNull(), F.col("ends")[0]).alias("low"),
        F.when(F.col("r").isNotNull(), F.col("ends")[1]).alias("high"))
