"""Sorting, top-k and stable row ranges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    ``orderBy(...).limit(k)`` plans as a top-k of each partition followed by
    one merge of at most k rows for each of them (``TakeOrderedAndProject``),
    with no full sort or shuffle of the input; the rank is numbered over those
    k rows only. For a k that grows with the data use ``row_range``.
    """
    picked = df.orderBy(*order).limit(k)
    return picked.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def row_range(df: DataFrame, order: Sequence[Column], first: int, last: int | None,
              position: str = "position") -> DataFrame:
    """Rows ``first`` to ``last`` (0-based, both included) of ``df`` in ``order``.

    Positions come from a range-partitioned global sort: each sorted
    partition is counted, the counts are summed into offsets, and each row's
    position is its partition offset plus its index in the partition. The
    numbered sort is checkpointed to the shared checkpoint folder first, so the
    counts and the rows come from the same materialised partitions. No row
    passes through the driver.
    """
    from chartwise.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order)
    with_pid = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id())
    # Row index inside a partition: monotonically_increasing_id puts the
    # partition id in the upper bits and the record number in the lower 33.
    local = F.col("_idx") - F.shiftleft(F.col("_pid").cast("long"), 33)
    staged = with_pid.withColumn("_local", local).drop("_idx").checkpoint(eager=True)
    # One number for each partition, few enough to be added up here.
    sizes = sorted(staged.groupBy("_pid").count().collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(pid, start) for (pid, _), start in zip(sizes, starts)], "_pid int, _offset long")
    numbered = (staged.join(F.broadcast(offsets), "_pid")
                .withColumn(position, (F.col("_offset") + F.col("_local")).cast("long")))
    cond = F.col(position) >= first
    if last is not None:
        cond = cond & (F.col(position) <= last)
    return numbered.where(cond).drop("_pid", "_local", "_offset")
