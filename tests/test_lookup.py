"""Batched lookups: batch sizes, failed batches reported per key, the rest intact."""

from chartwise.sources.lookup import batched_lookup


def fake_service(keys):
    # Made-up service for the test: refuses any batch holding key "k13".
    if "k13" in keys:
        raise TimeoutError("no answer")
    return {k: f'{{"id": "{k}"}}' for k in keys if k != "k7"}


def test_batches_and_failures(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(100)] + [("k5",), (None,)], "id string")
    out = batched_lookup(keys, "id", fake_service, batch_size=20, max_parallel=3).toPandas()
    assert sorted(out.key) == sorted(f"k{i}" for i in range(100))
    sizes = out.groupby("batch_no").size()
    assert sizes.max() <= 20
    failed = out[out.error.notna()]
    assert "k13" in set(failed.key)
    assert failed.payload.isna().all()
    assert (failed.groupby("batch_no").size() == sizes[failed.batch_no.unique()]).all()
    ok = out[out.error.isna()]
    assert ok[ok.key == "k7"].payload.isna().all()
    assert ok[ok.key != "k7"].payload.notna().all()
