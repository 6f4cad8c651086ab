"""Keeping one row per key.

All operators here shuffle once on the key. Per-key work is a partial
(map-side) aggregation or a window limited to the first row, so a key that
holds a large share of the rows costs one combined group, not a hot task that
sorts all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_row_per_key(df: DataFrame, keys: Sequence[str], metric: str,
                     nulls_first: bool = True, ties: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the largest ``metric`` per key; null keys form one group.

    With ``nulls_first`` a null metric ranks above every number, as a
    descending SQL sort does in most databases, so a key with a null snapshot
    keeps that snapshot. Ties on the metric go to the largest value of
    ``ties`` in turn (by default the remaining columns in table order, a
    present value beating a null), which makes the choice repeatable.

    Implemented as a ``max_by`` aggregation over a struct of the row, so a key
    holding a third of all rows is reduced by the map-side partial
    aggregation before the shuffle instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    if ties is None:
        ties = [c for c in others if c != metric]
    order = F.when(F.col(metric).isNull(), F.lit(1 if nulls_first else -1)).otherwise(0)
    order_key = F.struct(order.alias("_null_rank"), F.col(metric).alias("_metric"),
                         *[F.col(t) for t in ties])
    agg = (df.groupBy(*keys)
             .agg(F.max_by(F.struct(*[F.col(c) for c in others]), order_key).alias("_row")))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def any_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key, null being a value of its own; which one is open.

    Exact repeated rows collapse. The choice is the smallest row in Spark's
    struct order, so the result is deterministic and re-running on its own
    output returns it unchanged.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    agg = df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
