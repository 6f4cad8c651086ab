"""Catalogue-size bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges of the closed-on-the-right track-count bins; above the last edge
# a value falls in the open bin '200+'.
TRACK_BIN_EDGES = (25, 50, 75, 100, 125, 150, 175, 200)


def track_bin_labels(edges: tuple[int, ...] = TRACK_BIN_EDGES) -> list[str]:
    """Bin labels from the smallest to the largest: '1-25', ..., '176-200', '200+'."""
    lows = (1,) + tuple(e + 1 for e in edges[:-1])
    return [f"{lo}-{hi}" for lo, hi in zip(lows, edges)] + [f"{edges[-1]}+"]


def track_bin_index(value: Column | str, edges: tuple[int, ...] = TRACK_BIN_EDGES) -> Column:
    """1 for the smallest bin up to len(edges) + 1 for the open bin; null stays null.

    Values of zero and below land in the first bin.
    """
    value = F.col(value) if isinstance(value, str) else value
    expr = F.when(value.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges, start=1):
        expr = expr.when(value <= edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1))


def track_bin_label(value: Column | str, edges: tuple[int, ...] = TRACK_BIN_EDGES) -> Column:
    """The label of the bin ``value`` falls in, or null."""
    labels = track_bin_labels(edges)
    index = track_bin_index(value, edges)
    expr = F.when(index.isNull(), F.lit(None).cast("string"))
    for i, label in enumerate(labels, start=1):
        expr = expr.when(index == i, F.lit(label))
    return expr


def release_decade(year: Column | str) -> Column:
    """First year of the decade of a release year: 1994 -> 1990.

    Album rows use year 0 when the release date is unknown, so a year of zero
    or below, like a null year, gives null.
    """
    year = F.col(year) if isinstance(year, str) else year
    return F.when(year > 0, year - F.pmod(year, F.lit(10)))
