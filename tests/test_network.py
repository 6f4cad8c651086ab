"""The network of artists against a plain search, on tables and on built networks."""

import random
from collections import defaultdict

import pytest

from chartwise.operators.components import circles, steps_from
from chartwise.plans.artists import track_totals
from chartwise.plans.network import artist_network, neighbour_counts
from chartwise.plans.popularity import popular_artists
from chartwise.sources.tables import Tables
from tests.conftest import data_dir


def neighbours(links):
    groups, near = defaultdict(set), defaultdict(set)
    for group, member in links:
        groups[group].add(member)
    for members in groups.values():
        for m in members:
            near[m] |= members - {m}
    return near


def distances(near, starts):
    steps, edge = dict.fromkeys(starts, 0), list(starts)
    for member in edge:
        for other in near[member]:
            if other not in steps:
                steps[other] = steps[member] + 1
                edge.append(other)
    return steps


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_network_equals_a_plain_search(spark, scale):
    base = data_dir(scale)
    albums = Tables(spark, base).albums
    tracks = {r.artist_id: r.total_tracks or 0 for r in track_totals(albums).collect() if r.artist_id is not None}
    artists = {a for a, n in tracks.items() if n <= 500}
    popular = {r.artist_id for r in popular_artists(spark, base).collect()} & artists
    near = neighbours([r for r in albums.select("album_id", "artist_id").collect() if r.artist_id in artists])
    steps = distances(near, popular)
    found = {r.artist_id: tuple(r)[1:] for r in artist_network(spark, base).collect()}
    assert found == {a: (a in popular, len(near[a]), len(near[a] & popular), min(distances(near, [a]), key=str.encode), steps.get(a))
                     for a in artists}


def built_networks():
    draw = random.Random(5)
    order = draw.sample(range(300), 300)
    chain = [(f"c{k}", f"m{order[k + side]:03d}") for k in range(299) for side in (0, 1)]
    crowd = [("all", f"x{k}") for k in range(400)] + [("again", f"x{k}") for k in range(400)] + [("few", f"x{k}") for k in range(0, 400, 40)]
    loose = [(f"g{draw.randrange(60)}", f"y{draw.randrange(120)}") for _ in range(150)]
    return {"chain": chain, "many": chain[:20] + crowd + [("few", "outsider")] + loose, "none": []}


@pytest.mark.parametrize("name", built_networks())
def test_circles_and_counts_of_built_networks(spark, name):
    rows = sorted(set(built_networks()[name]))
    links = spark.createDataFrame([(g, m, m.endswith("0")) for g, m in rows], "group string, member string, marked boolean")
    near = neighbours(rows)
    assert {tuple(r) for r in circles(links).collect()} == {(m, min(distances(near, [m]))) for _, m in rows}
    assert {tuple(r) for r in neighbour_counts(links).collect()} == {
        (m, len(o), sum(x.endswith("0") for x in o)) for m, o in near.items() if o}
    if name != "chain":
        starts = {m for _, m in rows if m.endswith("00")}
        found = steps_from(links, links.where("member like '%00'"))
        assert dict(tuple(r) for r in found.collect()) == distances(near, starts)
