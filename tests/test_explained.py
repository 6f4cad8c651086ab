"""Explained shares against a numerical least-squares fit, and words of bios against SQL."""

import numpy as np
import pandas as pd
import pytest

from chartwise.plans.bios import bio_words
from chartwise.plans.drivers import DRIVERS, driver_table
from chartwise.plans.explained import ITEMS, explained_share, popularity_explained, rank_products
from tests.conftest import check_against_sql, data_dir


def fitted_share(ranks: pd.DataFrame, columns) -> float:
    y = ranks.iloc[:, 0] - ranks.iloc[:, 0].mean()
    x = (ranks[list(columns)] - ranks[list(columns)].mean()).to_numpy()
    rest = y - x @ np.linalg.lstsq(x, y, rcond=1e-9)[0] if len(columns) else y
    return 1 - (rest @ rest) / (y @ y)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shares_equal_a_numerical_fit(spark, scale):
    ranks = driver_table(spark, data_dir(scale)).toPandas()[["follower_count", *DRIVERS]].dropna().rank()
    found = popularity_explained(spark, data_dir(scale)).toPandas().set_index("item")
    assert list(found.index) == list(ITEMS) and (found.n == len(ranks)).all()
    if len(ranks) < 2 or ranks.follower_count.nunique() < 2:
        assert found[["alone", "extra"]].isna().all(axis=None)
        return
    for item, drivers in ITEMS.items():
        others = [d for d in DRIVERS if d not in drivers]
        assert found.alone[item] == pytest.approx(fitted_share(ranks, drivers), abs=1e-9)
        assert found.extra[item] == pytest.approx(fitted_share(ranks, DRIVERS) - fitted_share(ranks, others), abs=1e-9)


def test_constants_and_copies_add_nothing(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=500).round(1)
    table = pd.DataFrame({"id": range(500), "y": x + draw.normal(size=500), "x": x, "grown": np.exp(x), "same": 3.0, "z": draw.random(500)})
    columns = tuple(table.columns[1:])
    rows = rank_products(spark.createDataFrame(table), "id", columns).collect()
    products = {(r.i, r.j): int(r.total) for r in rows}
    assert len(products) == 15
    assert explained_share(products, [1]) == explained_share(products, [2, 3, 1]) == explained_share(products, [3, 2])
    assert explained_share(products, []) == explained_share(products, [3]) == 0
    assert float(explained_share(products, [1, 4])) == pytest.approx(fitted_share(table[list(columns)].rank(), ["x", "z"]), abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bio_words_match_sql(spark, scale):
    check_against_sql(bio_words(spark, data_dir(scale)), "bio_words", scale)


def test_words_of_made_up_bios(spark, tmp_path):
    """Accounts and bios are made up for this test."""
    socials = spark.read.parquet(f"{data_dir('odd')}/artist_socials.parquet").schema
    users = spark.read.parquet(f"{data_dir('odd')}/twitter.parquet").schema
    blank = lambda schema, **known: tuple(known.get(f.name) for f in schema)
    artists = [blank(socials, artist_id=f"a{k}", follower_count=k, twitter=f"https://t.example/{h}") for k, h in enumerate("uuvwx")]
    bios = [("u", "Étoile-Étoile 7x"), ("u", "étoile_new"), ("v", ""), ("w", None), ("x", "NEW 東京")]
    spark.createDataFrame(artists, socials).write.parquet(f"{tmp_path}/artist_socials.parquet")
    spark.createDataFrame([blank(users, username=u, bio=b) for u, b in bios * 2], users).write.parquet(f"{tmp_path}/twitter.parquet")
    for name in ("albums", "tracks"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.word: tuple(r)[1:] for r in bio_words(spark, str(tmp_path)).collect()}
    # Four artists have a bio, the last of them is popular.
    assert found == {"étoile": (2, 0, 0.0), "7x": (2, 0, 0.0), "new": (3, 1, pytest.approx(4 / 3)), "東京": (1, 1, 4.0)}
