"""Near-duplicate groups against all pairs compared, and connected components."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from chartwise.llm import near_duplicates
from chartwise.llm.components import connected_components
from chartwise.llm.near_duplicates import duplicate_groups, similarity
from llm_tables import WORDS, prose, table


def changed(text: str, seed: int, times: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(times):
        words[draw.randrange(len(words))] = draw.choice(WORDS)
    return " ".join(words)


def runs(text: str) -> set:
    words = text.lower().replace(".", " ").split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or {tuple(words)}


def smallest_in_group(n: int, links) -> list[int]:
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_groups_equal_those_of_all_pairs(spark):
    originals = [prose(k, 150) for k in range(20)]
    texts = originals + [changed(originals[k % 5], k, 3) for k in range(60)] + originals[:3] * 4 + [prose(99, 4)] * 2
    sets = [runs(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    rows = {r.doc_id: r.group_id for r in duplicate_groups(table(spark, texts)).collect()}
    assert [rows[k] for k in range(len(texts))] == smallest_in_group(len(texts), links)


def test_similar_texts_in_a_large_bucket_need_no_hub(spark, monkeypatch):
    originals = [prose(k, 150) for k in range(20)]
    texts = originals + [changed(text, k, 3) for k, text in enumerate(originals)]
    sign = near_duplicates.text_signatures
    monkeypatch.setattr(near_duplicates, "text_signatures", lambda docs, rarity: sign(docs, rarity).withColumn(
        "bands", F.array(F.lit(1).cast("long"))))
    rows = {r.doc_id: r.group_id for r in duplicate_groups(table(spark, texts)).collect()}
    assert rows == {k: k % 20 for k in range(40)}


def test_odd_rows_are_grouped_by_equal_text(odd_documents, odd_texts, no_documents):
    rows = {r.doc_id: r.group_id for r in duplicate_groups(odd_documents).collect()}
    assert len(rows) == len(odd_texts)
    assert rows[0] == rows[1] == 0 and rows[2] == 2 and rows[7] == 7 and rows[4] == rows[5] == 4
    assert duplicate_groups(no_documents).count() == 0


def test_similarity_weighs_common_runs():
    a = np.array([1, 2, 3]), np.array([1.0, 1.0, 2.0])
    b = np.array([2, 3, 4]), np.array([1.0, 1.0, 4.0])
    assert similarity(a, b) == max(2 / 8, 2 / 4)


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(6)
    chain = [(k, k + 1) for k in range(100, 160)]
    draw.shuffle(chain)
    edges = chain + [(500, 500 + k) for k in range(1, 80)] + [(1, 2), (2, 3), (3, 1), (7, 7), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{500 + k: 500 for k in range(80)}, 1: 1, 2: 1, 3: 1}
