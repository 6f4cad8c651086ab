"""Differing rows against counts of whole rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from chartwise.operators.differences import differing_rows

SCHEMA = "a string, b string, n long"


def found(spark, left, right):
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (left, right)]
    return {tuple(r[:3]): (r.source_rows, r.loaded_rows) for r in differing_rows(*tables).collect()}


def expected(left, right):
    a, b = Counter(left), Counter(right)
    return {row: (a[row], b[row]) for row in a | b if a[row] != b[row]}


def test_lost_changed_repeated_and_extra_rows(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["x", "X", "", None, "é"]), draw.choice(["y", None]), draw.choice([None, *range(200)])) for _ in range(3000)]
    copy = [r for r in rows if draw.random() > 0.01] + draw.choices(rows, k=20) + [("new", None, 1)]
    draw.shuffle(copy)
    assert len(found(spark, rows, copy)) > 20 and found(spark, rows, copy) == expected(rows, copy)
    assert found(spark, rows, rows[::-1]) == {}


def test_values_that_swap_places_with_nulls_differ(spark):
    left, right = [("p", None, 1), (None, "q", 2)], [(None, "p", 1), ("q", None, 2)]
    assert found(spark, left, right) == expected(left, right)
    assert found(spark, left, []) == expected(left, [])
    assert found(spark, [], []) == {}


def test_one_lost_row_of_many(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("a"), F.lit(None).cast("string").alias("b"), "id")
    changed = differing_rows(rows, rows.where("id != 77"))
    assert [tuple(r) for r in changed.collect()] == [("77", None, 77, 1, 0)]
