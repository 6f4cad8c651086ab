"""Joins and reshaping that the analyses need beyond Spark's own operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def merge_frames(left: DataFrame, right: DataFrame, on: Sequence[str],
                 suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner join where null keys match each other; clashing columns get suffixes.

    Spark plans the null-safe equality as an ordinary hash or sort-merge
    join on (key, key-is-null), so it shuffles like any equi-join.
    """
    on = list(on)
    l_only = [c for c in left.columns if c not in on]
    r_only = [c for c in right.columns if c not in on]
    clash = set(l_only) & set(r_only)
    a, b = left.alias("_l"), right.alias("_r")
    cond = None
    for k in on:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = a.join(b, cond, "inner")
    cols = [F.col(f"_l.{k}").alias(k) for k in on]
    cols += [F.col(f"_l.{c}").alias(c + suffixes[0] if c in clash else c) for c in l_only]
    cols += [F.col(f"_r.{c}").alias(c + suffixes[1] if c in clash else c) for c in r_only]
    return joined.select(*cols)


def complete_groups(grouped: DataFrame, key: str, labels: Sequence[str],
                    order_name: str = "ordinal") -> DataFrame:
    """Lay grouped rows over a fixed ordered label list; a missing label gets nulls.

    Groups whose key is not a label are dropped. The label list is a
    parameter (a handful of rows): it is broadcast to filter the grouped rows
    while they are scanned, and the few rows left are joined to it, so no
    explicit broadcast depends on how many groups there are.
    """
    spark = grouped.sparkSession
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(labels, start=1)],
                                  f"{order_name} int, {key} string")
    labelled = grouped.join(F.broadcast(frame.select(key)), key, "left_semi")
    return frame.join(labelled, key, "left").orderBy(order_name)


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into null, the one marker of a missing value."""
    return df.withColumns({
        f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name))
        for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))})
