"""Catalogue-size analyses against their SQL statements and hand-made edge cases."""

import pytest

from chartwise.functions.bins import release_decade
from chartwise.plans import catalog
from chartwise.schemas import ALBUMS, ARTIST_SOCIALS
from tests.conftest import data_dir


def test_flagship_has_nine_bins(spark):
    rows = catalog.followers_by_track_bin(spark, data_dir("sf0.001")).collect()
    assert [r.bin_order for r in rows] == list(range(1, 10))
    assert rows[0].track_bin == "200+" and rows[-1].track_bin == "1-25"


def test_release_decade_edges(spark):
    df = spark.createDataFrame([(1990,), (1999,), (2000,), (7,), (0,), (-5,), (None,)], "year int")
    got = [r.d for r in df.select(release_decade("year").alias("d")).collect()]
    assert got == [1990, 1990, 2000, 0, None, None, None]


def test_decade_profile_hand_made(spark):
    albums = spark.createDataFrame([
        ("a1", "x", "n", 1995, 10),
        ("a1", "x", "n", 1995, 10),    # repeated row counts again
        ("a2", "x", "n", 2003, 20),
        ("a3", "y", "n", 0, None),     # placeholder year and no track count
        ("a4", None, "n", 2011, 5),    # album without an artist
        ("a5", "z", "n", None, 4),
    ], ALBUMS)
    socials = spark.createDataFrame([
        ("x", 100, None, None), ("x", 300, None, None), ("y", None, None, None),
    ], ARTIST_SOCIALS)
    rows = {(r.artist_id, r.decade): r for r in catalog.catalog_by_decade(albums, socials).collect()}
    assert set(rows) == {("x", 1990), ("x", 2000), ("y", None), (None, 2010), ("z", None)}
    x90 = rows[("x", 1990)]
    assert (x90.album_rows, x90.total_tracks, x90.follower_count) == (2, 20, 300)
    assert x90.catalogue_share == pytest.approx(0.5)
    assert rows[("y", None)].catalogue_share is None
    assert rows[("y", None)].follower_count is None
    assert rows[("z", None)].follower_count is None and rows[("z", None)].catalogue_share == 1.0

    by_debut = catalog.followers_by_debut(albums, socials).collect()
    # Only x has a dated album and a known follower count; it is not above its own p90.
    assert [(r.debut_decade, r.artists, r.mean_followers, r.popular_artists) for r in by_debut] == [
        (1990, 1, 300.0, 0)]


def test_commonest_name_tie_rules(spark):
    from chartwise.plans.artists import commonest_name

    tracks = spark.createDataFrame([
        ("a", "Beta"), ("a", "Alpha"), ("a", "Beta"),          # most rows wins
        ("b", "Zed"), ("b", "Abe"),                             # tie: alphabetically first
        ("c", None), ("c", None), ("c", "Known"),               # a known name beats null
        ("d", None),                                            # only a null name
        (None, "Nobody"),
    ], "artist_id string, artist_name string")
    got = {r.artist_id: r.artist_name for r in commonest_name(tracks).collect()}
    assert got == {"a": "Beta", "b": "Abe", "c": "Known", "d": None, None: "Nobody"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_name_per_artist_against_brute_force(spark, scale):
    import pandas as pd

    base = data_dir(scale)
    both = catalog.artist_catalog(spark, base).toPandas()
    one = catalog.artist_catalog(spark, base, one_name_per_artist=True).toPandas()
    assert one["artist_id"].is_unique
    assert set(one["artist_id"]) == set(both["artist_id"])

    tracks = pd.read_parquet(f"{base}/tracks.parquet", columns=["artist_id", "artist_name"])
    tracks = tracks[tracks["artist_id"].isin(set(one["artist_id"]))]
    counts = tracks.groupby(["artist_id", "artist_name"], dropna=False).size().reset_index(name="n")
    expected = {}
    for artist, group in counts.groupby("artist_id"):
        ranked = sorted(group.itertuples(), key=lambda r: (pd.isna(r.artist_name), -r.n,
                                                           "" if pd.isna(r.artist_name) else r.artist_name))
        expected[artist] = None if pd.isna(ranked[0].artist_name) else ranked[0].artist_name
    got = {r.artist_id: (None if pd.isna(r.artist_name) else r.artist_name) for r in one.itertuples()}
    assert got == expected

    per_artist = both.drop_duplicates("artist_id").set_index("artist_id")
    merged = one.set_index("artist_id").join(per_artist, rsuffix="_all")
    assert (merged["total_tracks"] == merged["total_tracks_all"]).all()
    assert merged["follower_count"].fillna(-1).eq(merged["follower_count_all"].fillna(-1)).all()


def test_flagship_one_name_option_keeps_nine_bins(spark):
    rows = catalog.followers_by_track_bin(spark, data_dir("sf0.01"), one_name_per_artist=True).collect()
    assert [r.track_bin for r in rows][0] == "200+" and len(rows) == 9
