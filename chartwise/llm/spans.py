"""Pattern matches with their places in a text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,match:string,before:string>>"
#: Characters of context kept before a match.
CONTEXT = 24


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, all values up to it combined (a sum, a maximum).

    Each step combines what lies twice as far apart as in the step before, so
    an array of n values takes n log n operations.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda sums, step: F.transform(sums, lambda value, at: F.when(
        at >= step, combine(value, F.get(sums, at - step))).otherwise(value)))


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: an array of (start, end, match, before), counted in code points.

    Each match is taken together with the text before it, and the lengths of
    both add up to the places. A null text gives null.
    """
    anchored = F.lit(rf"(?s)\G(.*?)({pattern})")
    gaps, matches = (F.regexp_extract_all(text, anchored, F.lit(group)) for group in (1, 2))
    pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(
        (F.length(gap) + F.length(match)).alias("size"), match.alias("match"), F.right(gap, F.lit(CONTEXT)).alias("before")))

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda pair: pair["size"]), lambda a, b: a + b)
        return F.zip_with(pairs, ends, lambda pair, end: F.struct(
            (end - F.length(pair["match"])).alias("start"), end.alias("end"), pair["match"].alias("match"),
            pair["before"].alias("before")))

    # The array of one names the pairs, so that the text is searched once for each group.
    return F.get(F.transform(F.array(pairs), placed), F.lit(0))


def no_spans() -> Column:
    return F.array().cast(SPANS)


def span_text(spans: Column) -> Column:
    """Spans with ``kind``, ``start`` and ``end`` as ``kind:start:end``, comma-joined in order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
