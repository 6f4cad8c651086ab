"""Linking artists to account snapshots, checked by brute force over the source rows."""

import pandas as pd
import pytest

from chartwise.functions.handles import handle_from_url
from chartwise.plans import accounts
from tests.conftest import data_dir

METRICS = ["followers", "following", "likes", "tweets", "verified"]


def _handle(url):
    if not isinstance(url, str):
        return None
    pieces = url.split("/")
    return pieces[3].split("?", 1)[0] if len(pieces) >= 4 else None


def _key(v):
    return None if pd.isna(v) else v


def test_handle_rule_matches_python(spark):
    # Made-up profile links covering short, query-string and odd forms.
    urls = ["https://twitter.com/SomeBand", "https://twitter.com/Some_Band?lang=en", "twitter.com/x",
            "https://twitter.com/", "https://twitter.com/@At#Tag/extra", None, "a/b/c/d?e?f"]
    df = spark.createDataFrame([(u,) for u in urls], "twitter string")
    got = [r.h for r in df.select(handle_from_url("twitter").alias("h")).collect()]
    assert got == [_handle(u) for u in urls]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_link_social_accounts_brute_force(spark, scale, tmp_path):
    base = data_dir(scale)
    out = str(tmp_path / "link")
    linked = accounts.link_social_accounts(spark, base, out).toPandas()

    socials = pd.read_parquet(f"{base}/artist_socials.parquet")
    saved = pd.read_parquet(f"{out}/artists")
    # One saved row per artist, each a source row with its derived handle.
    assert not saved["artist_id"].duplicated().any()
    assert set(map(_key, saved["artist_id"])) == set(map(_key, socials["artist_id"]))
    source_rows = {tuple(map(_key, r)) for r in socials[["artist_id", "follower_count", "twitter", "instagram"]]
                   .itertuples(index=False)}
    for r in saved.itertuples(index=False):
        assert (_key(r.artist_id), _key(r.follower_count), _key(r.twitter), _key(r.instagram)) in source_rows
        assert _key(r.username) == _handle(_key(r.twitter))

    # Accounts: per id the rows tied for the most followers, a null count ranking first.
    twitter = pd.read_parquet(f"{base}/twitter.parquet")
    twitter = twitter[twitter["id"].notna()]
    candidates, settled = {}, {}
    for account_id, rows in twitter.groupby("id"):
        if rows["followers"].isna().any():
            top = rows[rows["followers"].isna()]
        else:
            top = rows[rows["followers"] == rows["followers"].max()]
        complete = top.dropna(subset=["username", *METRICS])
        candidates[account_id] = {tuple(map(_key, r)) for r in complete[["username", *METRICS]]
                                  .itertuples(index=False)}
        if len(complete) == len(top):
            settled[account_id] = True
        elif len(complete) == 0:
            settled[account_id] = False

    saved_by_handle = {}
    for r in saved[saved["username"].notna()].itertuples(index=False):
        saved_by_handle.setdefault(r.username, []).append((r.artist_id, _key(r.follower_count)))

    for r in linked.itertuples(index=False):
        assert (r.artist_id, _key(r.follower_count)) in saved_by_handle[r.username]
        fields = (r.username, *[_key(getattr(r, m)) for m in METRICS])
        assert fields in candidates[r.account_id]

    pairs = linked.groupby(["artist_id", "account_id"]).size()
    assert (pairs == 1).all()
    linked_ids = set(linked["account_id"])
    for account_id, present in settled.items():
        handles = {u for u, *_ in candidates[account_id]} if present else set()
        if present and handles & set(saved_by_handle):
            assert account_id in linked_ids
        if not present:
            assert account_id not in linked_ids
    # Each linked account brings every saved artist with its handle.
    for account_id, group in linked.groupby("account_id"):
        handle = group["username"].iloc[0]
        assert sorted(group["artist_id"]) == sorted(a for a, _ in saved_by_handle[handle])

    for part in ("correlations", "profile"):
        assert len(pd.read_parquet(f"{out}/{part}")) > 0
