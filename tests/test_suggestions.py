"""Accounts suggested by name, against a comparison of all pairs."""

import unicodedata

import numpy as np
import pandas as pd
import pytest

from chartwise.operators.similar import names_to_compare, similar_names
from chartwise.plans.suggestions import known_link_accuracy, suggest_accounts
from tests.conftest import data_dir
from tests.test_linking import _handle


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def match(a: str, b: str) -> int | None:
    longer = max(len(a), len(b))
    if abs(len(a) - len(b)) * 10 > longer:
        return None
    found = edits(a, b)
    return found if found * 10 <= longer else None


def plain(name) -> str:
    return "".join(c for c in name.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") \
        if isinstance(name, str) else ""


def test_no_similar_pair_is_lost(spark):
    draw = np.random.default_rng(5)
    letters = list("abé😀")
    left, right = ["", None, "abba", "a" * 300], ["", None, "abba", "abbb", "a" * 290 + "b" * 20, "a" * 270]
    for _ in range(150):  # made-up names, each with a copy that has a few edits at random places
        name = list(draw.choice(letters, draw.integers(1, 48)))
        left.append("".join(name))
        for _ in range(draw.integers(0, len(name) // 9 + 2)):
            at = draw.integers(0, len(name) + 1)
            name[at:at + draw.integers(0, 2)] = list(draw.choice(letters, draw.integers(0, 2)))
        right.append("".join(name))
    tables = [spark.createDataFrame([(n,) for n in names * 2], "name string") for names in (left, right)]
    found = sorted(tuple(r) for r in similar_names(*tables).collect())
    expected = {(a, b, match(a, b)) for a in left if a for b in right if b and match(a, b) is not None}
    assert found == sorted(expected) and len(found) > 100


def test_names_with_a_common_half_are_not_compared(spark):
    halves = [a + b + c for a in "bdfg" for b in "aeio" for c in "klmn"]  # made-up names
    left, right = (spark.createDataFrame([(f"silent{half}{end}",) for half in halves], "name string") for end in ("ora", "uxi"))
    assert names_to_compare(left, right).count() == 0
    assert names_to_compare(left, left).distinct().count() < len(halves) ** 2 / 4


def expected_suggestions(base: str) -> list[tuple]:
    socials, tracks, twitter = (pd.read_parquet(f"{base}/{t}.parquet") for t in ("artist_socials", "tracks", "twitter"))
    socials["handle"] = socials.twitter.map(_handle)
    users, handles = set(twitter.username.dropna()), set(socials.handle.dropna())
    linked = set(socials.artist_id[socials.handle.isin(users)])
    artist_names = tracks.assign(name=tracks.artist_name.map(plain)).groupby("artist_id").name.agg(set)
    known = twitter[twitter.id.notna()]
    taken = set(known.id[known.username.isin(handles)])
    free = {i: (set(rows.name.map(plain)) - {""}, rows.followers.max()) for i, rows in
            known[~known.id.isin(taken)].groupby("id")}
    result = []
    for artist in set(socials.artist_id) - linked:
        near = []
        for account, (names, followers) in free.items():
            found = [m for a in artist_names.get(artist, set()) - {""} for b in names if (m := match(a, b)) is not None]
            if found:
                near.append((min(found), -1 if pd.isna(followers) else followers, account))
        if near:
            least = min(near)[0]
            near = [n for n in near if n[0] == least]
            result.append((artist, min(near, key=lambda n: (-n[1], n[2]))[2], least, len(near)))
    return sorted(result)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_equal_all_pairs(spark, scale, tmp_path):
    found = suggest_accounts(spark, data_dir(scale), str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == expected_suggestions(data_dir(scale))
    accuracy = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert accuracy.right <= accuracy.matched <= accuracy.artists


def test_known_links_are_found(spark):
    found = known_link_accuracy(spark, data_dir("sf0.1")).first()
    assert found.artists > 500 and found.precision >= 0.9 and found.recall >= 0.5, found
