"""Properties that must hold whatever the data layout."""

import pytest
from pyspark.sql import functions as F

from chartwise.plans import accounts, catalog, influence, summaries
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", [catalog.artist_catalog, catalog.followers_by_track_bin,
                                 accounts.best_snapshot_per_account, summaries.artist_track_totals,
                                 summaries.track_duration_quantiles])
def test_independent_of_partition_count(spark, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(job(spark, data_dir("odd")))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows(job(spark, data_dir("odd")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float):
                assert vb is not None and abs(va - vb) <= 1e-9 * max(1.0, abs(va))
            else:
                assert va == vb


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bins_cover_every_catalogue_row(spark, scale):
    cat = catalog.artist_catalog(spark, data_dir(scale))
    dist = catalog.track_bin_distribution(spark, data_dir(scale))
    assert dist.agg(F.sum("artists")).first()[0] == cat.where(F.col("total_tracks").isNotNull()).count()


@pytest.mark.parametrize("job", [influence.social_influence, influence.audio_influence])
def test_correlation_symmetric(spark, job):
    cells = {(r.col_a, r.col_b): (r.r, r.n) for r in job(spark, data_dir("odd")).collect()}
    for (a, b), v in cells.items():
        assert cells[(b, a)] == v
        if a == b and v[0] is not None:
            assert v[0] == 1.0
        if v[0] is not None:
            assert -1.0 - 1e-12 <= v[0] <= 1.0 + 1e-12
