"""Looking keys up in an outside service, in batches, from Spark tasks.

The keys are de-duplicated, hash-partitioned into a bounded number of
partitions (which caps the number of concurrent callers of the service), and
sorted inside each partition. Each task then sends its keys in batches of
``batch_size`` through the caller's ``fetch`` function. A batch that fails is
logged and reported as one error row per key; the other batches are kept.

``fetch(keys: list[str]) -> dict[str, str | None]`` returns the raw response
body per key (``None`` when the service has nothing for a key). The results
should be written to storage before they are parsed, so that a plan which
uses them twice does not call the service twice; ``lookup_to_table`` does so.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)

RESULT_SCHEMA = "key string, batch_no long, payload string, error string"


def _batches(fetch: Callable[[list[str]], dict], batch_size: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        base = (ctx.partitionId() if ctx else 0) << 32
        n = 0
        pending: list[str] = []

        def flush(keys: list[str]) -> pd.DataFrame:
            nonlocal n
            batch_no = base + n
            n += 1
            try:
                got = fetch(list(keys))
                payloads = [got.get(k) for k in keys]
                errors = [None] * len(keys)
            except Exception as exc:
                LOG.warning("lookup batch %s of %d keys failed: %s", batch_no, len(keys), exc)
                payloads = [None] * len(keys)
                errors = [f"{type(exc).__name__}: {exc}"] * len(keys)
            return pd.DataFrame({"key": keys, "batch_no": [batch_no] * len(keys),
                                 "payload": payloads, "error": errors})

        for frame in frames:
            for k in frame["key"].tolist():
                pending.append(k)
                if len(pending) == batch_size:
                    yield flush(pending)
                    pending = []
        if pending:
            yield flush(pending)

    return run


def batched_lookup(keys: DataFrame, key_col: str, fetch: Callable[[list[str]], dict],
                   batch_size: int = 20, max_parallel: int = 8) -> DataFrame:
    """One row per distinct non-null key: key, batch_no, payload, error."""
    distinct = (keys.select(F.col(key_col).cast("string").alias("key"))
                .where(F.col("key").isNotNull()).distinct())
    spread = distinct.repartition(max_parallel, "key").sortWithinPartitions("key")
    return spread.mapInPandas(_batches(fetch, batch_size), RESULT_SCHEMA)


def lookup_to_table(keys: DataFrame, key_col: str, fetch: Callable[[list[str]], dict], path: str,
                    batch_size: int = 20, max_parallel: int = 8) -> DataFrame:
    """Run ``batched_lookup``, write its rows to ``path`` and read them back."""
    batched_lookup(keys, key_col, fetch, batch_size, max_parallel).write.mode("overwrite").parquet(path)
    return keys.sparkSession.read.parquet(path)
