"""Sound groups against distances worked out in numpy."""

import numpy as np
import pytest

from chartwise.operators.clusters import group_rows, scaled
from chartwise.plans import popularity, summaries
from chartwise.plans.sound import artist_sound_groups
from chartwise.schemas import ARTIST_AUDIO_MEANS
from tests.conftest import data_dir

FEATURES = list(ARTIST_AUDIO_MEANS)


def check_groups(points: np.ndarray, group: np.ndarray, distance: np.ndarray, groups: int) -> None:
    names = np.unique(group)
    assert len(names) == min(groups, len(np.unique(points, axis=0)))
    means = np.array([points[group == g].mean(axis=0) for g in names])
    to_each = np.sqrt(((points[:, None] - means[None]) ** 2).sum(axis=2))
    own = to_each[np.arange(len(points)), np.searchsorted(names, group)]
    assert np.allclose(own, distance, atol=1e-6)
    assert (to_each.min(axis=1) < own - 1e-9).mean() <= 0.005


@pytest.mark.parametrize("scale", ["sf0.1", "sf0.01", "odd"])
def test_artists_are_nearest_to_their_own_group(spark, scale, tmp_path):
    found = artist_sound_groups(spark, data_dir(scale), out_dir=str(tmp_path)).toPandas().sort_values("artist_id")
    means = summaries.artist_audio_means(spark, data_dir(scale)).toPandas().dropna().sort_values("artist_id")
    assert found.artist_id.tolist() == means.artist_id.tolist()
    x = means[FEATURES].to_numpy(float)
    check_groups((x - x.mean(axis=0)) / x.std(axis=0, ddof=1), found.sound_group.to_numpy(), found.distance.to_numpy(), 8)
    assert set(found.sound_group) == set(range(1, 9))
    popular = {r.artist_id for r in popularity.popular_artists(spark, data_dir(scale)).collect()}
    assert set(found.artist_id[found.popular]) == popular & set(found.artist_id)

    table = spark.read.parquet(f"{tmp_path}/groups").toPandas().sort_values("sound_group")
    means["sound_group"], means["popular"] = found.sound_group.to_numpy(), found.popular.to_numpy()
    own = means.groupby("sound_group")
    assert table.artists.tolist() == own.size().tolist()
    assert np.allclose(table.popular_share, own.popular.mean())
    assert np.allclose(table[FEATURES], own[FEATURES].mean())


def grouped(spark, values, k):
    points = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(values)], "id long, a double, b double")
    rows = group_rows(points, ["a", "b"], k).orderBy("id").collect()
    return np.array([r.g for r in rows]), np.array([r.distance for r in rows])


def test_clear_groups_of_unequal_size_are_found(spark):
    draw = np.random.default_rng(2)
    middles, sizes = np.array([[0, 0], [9, 0], [0, 9], [30, 30]]), [500, 20, 20, 3]
    values = np.concatenate([m + draw.normal(size=(n, 2)) * 0.3 for m, n in zip(middles, sizes)])
    group, distance = grouped(spark, values, 4)
    check_groups(values, group, distance, 4)
    assert sorted(np.bincount(group)) == sorted(sizes)


@pytest.mark.parametrize("values", [[(1, 1)] * 5, [(1, 1)] * 50 + [(2, 2), (3, 3)], [(k, 0) for k in range(8)], []])
def test_few_different_rows(spark, values):
    group, distance = grouped(spark, values, 8)
    if values:
        check_groups(np.array(values, float), group, distance, 8)


def test_a_constant_column_scales_to_zero(spark):
    rows = scaled(spark.createDataFrame([(0.1, 1.0), (0.1, 3.0), (0.1, 5.0)], "a double, b double"), ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [(0.0, -1.0), (0.0, 0.0), (0.0, 1.0)]
