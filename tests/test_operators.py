"""Hand-worked edge cases for the operators and expressions."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartwise.functions.bins import track_bin_label
from chartwise.functions.handles import handle_from_url
from chartwise.operators.dedup import any_row_per_key, best_row_per_key
from chartwise.operators.distributions import histograms
from chartwise.operators.ordering import row_range, top_k
from chartwise.operators.quantiles import exact_quantiles, exact_quantiles_by_column, percentile_buffer
from chartwise.operators.stats import correlation_matrix
from chartwise.plans.accounts import collapse_snapshots
from chartwise.plans.summaries import inferred_types


def test_handles(spark):
    urls = ["https://x.com/bob?l=en", "https://x.com/bob/status/1", "https://x.com/@Bob#t",
            "https://x.com/", "https://x.com/#!/bob", "a/b", "n/a", None, "  https://x.com/Sp ace "]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(handle_from_url("u")).collect()]
    assert got == ["bob", "bob", "@Bob#t", "", "#!", None, None, None, "Sp ace "]


def test_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0, 25, 26, 200, 201, None, -4]], "v int")
    got = [r[0] for r in df.select(track_bin_label("v")).collect()]
    assert got == ["1-25", "1-25", "26-50", "176-200", "200+", None, "1-25"]


def test_quantile_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    (row,) = exact_quantiles(df, "x", [0.9]).collect()
    assert math.isclose(row.value, 7.9) and row.n == 4


def test_quantile_empty_and_constant(spark):
    df = spark.createDataFrame([(5.0,)] * 7, "x double")
    assert [r.value for r in exact_quantiles(df, "x", [0.1, 0.9]).collect()] == [5.0, 5.0]
    (row,) = exact_quantiles(df.where("x > 9"), "x", [0.5]).collect()
    assert row.value is None and row.n == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-50, 50), st.none()), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.25, 0.5, 0.85, 0.9, 0.95, 1.0]))
def test_quantile_matches_buffer(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    a = exact_quantiles(df, "x", [q]).collect()[0]
    b = percentile_buffer(df, "x", [q]).collect()
    if a.n == 0:
        assert a.value is None
    else:
        assert math.isclose(a.value, b[0].value, abs_tol=1e-9)


def test_quantile_bracket_at_scale_with_hot_value(spark):
    # 200k rows, a third of them one value, the rest spread out: the sketch
    # bracket path (n above the accuracy) must give the exact answer.
    df = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise((F.col("id") * 7919) % 100_003).alias("x"))
    probs = [0.1, 0.33, 0.5, 0.9, 0.99]
    a = sorted((r.q, r.value) for r in exact_quantiles(df, "x", probs, accuracy=2_000).collect())
    b = sorted((r.q, r.value) for r in percentile_buffer(df, "x", probs).collect())
    for (qa, va), (qb, vb) in zip(a, b):
        assert qa == qb and math.isclose(va, vb, rel_tol=1e-12)


def test_quantiles_by_column(spark):
    df = spark.createDataFrame([(1, 10.0), (2, None), (3, 30.0), (4, 40.0)], "a int, b double")
    got = {(r.column_name, r.q): r.value for r in exact_quantiles_by_column(df, ["a", "b"], [0.5]).collect()}
    assert got == {("a", 0.5): 2.5, ("b", 0.5): 30.0}


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 4.0), (5.0, 4.0), (None, 9.0)], "a double, b double")
    cells = {(r.col_a, r.col_b): r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert math.isclose(cells[("a", "b")].r, 0.8660254, rel_tol=1e-7) and cells[("a", "b")].n == 3
    assert cells[("b", "a")].r == cells[("a", "b")].r
    assert cells[("a", "a")].r == 1.0 and cells[("a", "a")].n == 4


def test_correlation_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    cells = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] is None and cells[("b", "b")] is None and cells[("a", "a")] == 1.0


def test_best_row_null_first(spark):
    df = spark.createDataFrame([("x", 10, "p"), ("x", 20, "q"), ("x", None, "r"), ("y", 5, "s"),
                                (None, 1, "t"), (None, 2, "u")], "k string, m int, v string")
    got = {r.k: (r.m, r.v) for r in best_row_per_key(df, ["k"], "m").collect()}
    assert got == {"x": (None, "r"), "y": (5, "s"), None: (2, "u")}
    last = {r.k: r.m for r in best_row_per_key(df, ["k"], "m", nulls_first=False).collect()}
    assert last["x"] == 20


def test_any_row_per_key_is_stable(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("a", "b", 3), ("a", "b", 3)], "k string, k2 string, v int")
    once = any_row_per_key(df, ["k", "k2"])
    assert once.count() == 2
    twice = any_row_per_key(once, ["k", "k2"])
    assert once.exceptAll(twice).count() == 0


def test_collapse_snapshots(spark):
    df = spark.createDataFrame([("h", "a", 1, 9, "12"), ("h", None, 5, 2, "NA")],
                               "username string, name string, likes long, tweets long, media string")
    df = df.withColumns({c: F.lit(None).cast("long") for c in ("following", "followers")}).withColumn(
        "verified", F.lit(None).cast("int"))
    (row,) = collapse_snapshots(df).collect()
    assert (row.observation_ct, row.likes, row.tweets, row.media) == (1, 5, 9, 12)


def test_inferred_types(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, None), (2.0, 2.5, 1e30, None), (None, None, None, None)],
                               "a double, b double, c double, d double")
    got = {r.column_name: r.inferred_type for r in inferred_types(df, "t").collect()}
    assert got == {"a": "BIGINT", "b": "DOUBLE", "c": "DOUBLE", "d": "DOUBLE"}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 3.0), (10.0, 3.0), (5.0, 3.0), (None, None)], "a double, c double")
    rows = {(r.column_name, r.bin): r["count"] for r in histograms(df, ["a", "c"], 10).collect()}
    assert rows[("a", 1)] == 1 and rows[("a", 6)] == 1 and rows[("a", 10)] == 1
    assert rows[("c", 1)] == 3 and sum(v for (c, _), v in rows.items() if c == "c") == 3
    assert len(rows) == 20


def test_top_k_and_row_range(spark):
    df = spark.createDataFrame([(i, f"n{i % 7}") for i in range(50)], "v int, s string").repartition(5)
    top = top_k(df, [F.desc("v")], 3).collect()
    assert [(r.rank, r.v) for r in top] == [(1, 49), (2, 48), (3, 47)]
    rng = row_range(df, [F.asc("v")], 10, 14).collect()
    assert sorted((r.position, r.v) for r in rng) == [(i, i) for i in range(10, 15)]
    tail = row_range(df, [F.asc("v")], 45, 100).collect()
    assert sorted(r.v for r in tail) == [45, 46, 47, 48, 49]


def test_top_k_of_several_partitions_and_beyond_the_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(30)], "v int").repartition(4)
    got = [(r.rank, r.v) for r in top_k(df, [F.desc("v")], 5).orderBy("rank").collect()]
    assert got == [(1, 29), (2, 28), (3, 27), (4, 26), (5, 25)]
    assert top_k(df, [F.desc("v")], 99).count() == 30


def test_merge_frames_matches_null_keys(spark):
    from chartwise.operators.relational import merge_frames

    a = spark.createDataFrame([(None, 1), ("k", 2)], "k string, v int")
    b = spark.createDataFrame([(None, 3), ("k", 4), ("z", 5)], "k string, v int")
    got = sorted((r.k or "", r.v_x, r.v_y) for r in merge_frames(a, b, ["k"]).collect())
    assert got == [("", 1, 3), ("k", 2, 4)]
    assert a.join(b, "k").count() == 1


def test_complete_groups_and_missing(spark):
    import math as m

    from chartwise.operators.relational import complete_groups, normalize_missing

    # Groups outside the label list, the null group included, are dropped.
    g = spark.createDataFrame([("b", 2.0), ("z", 9.0), (None, 1.0)], "label string, v double")
    rows = complete_groups(g, "label", ["a", "b", "c"]).collect()
    assert [(r.ordinal, r.label, r.v) for r in rows] == [(1, "a", None), (2, "b", 2.0), (3, "c", None)]
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    assert [r.x for r in normalize_missing(df).collect()] == [None, 1.0]
    assert not m.isnan(1.0)


def test_apply_scalar(spark):
    from chartwise.functions.udf import apply_scalar

    df = spark.createDataFrame([("ab",), (None,)], "s string")
    assert [r[0] for r in df.select(apply_scalar("s", lambda v: v.upper())).collect()] == ["AB", None]
