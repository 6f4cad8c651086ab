"""Trie nodes against a trie built turn by turn."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from chartwise.llm.conversation_trie import RangeMinimum, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def found(nodes) -> list[tuple]:
    rows = nodes.drop("node").collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in rows)


def table(spark, conversations):
    rows = [(conv, k, role, text, 1, "x") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def small_blocks(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    yield
    spark.conf.set(name, before)


def made_up(seed: int, count: int) -> dict:
    """Made-up conversations of few different turns, so that many begin alike; some have no turn."""
    draw = random.Random(seed)
    return {k: [("user" if d % 2 else "system", draw.choice(["a", "bé", "日本", ""])) for d in range(draw.randint(0, 6))]
            for k in range(count)}


@pytest.mark.parametrize("count", [1, 2, 40, 400])
def test_nodes_equal_those_of_a_plain_trie(spark, small_blocks, count):
    conversations = made_up(count, count)
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    assert found(prefix_nodes(table(spark, conversations), ids)) == expected(conversations)


def test_shared_first_turn_one_chain_and_equal_conversations(spark, small_blocks):
    conversations = {k: [("user", "hello"), ("assistant", f"answer {k}")] for k in range(50)}
    conversations |= {100 + k: [("user", "hello")] * k for k in range(1, 30)}
    conversations |= {200 + k: [("user", "hello"), ("assistant", "same")] for k in range(40)}
    assert found(prefix_nodes(table(spark, conversations))) == expected(conversations)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, None), (1, 2, "user", None), (None, 0, "user", "lost"),
            (2, 0, "", ""), (2, 5, "user", "b"), (2, 5, "user", "b")]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    assert found(prefix_nodes(turns)) == expected(
        {1: [("", ""), ("user", "b"), ("user", "")], 2: [("", ""), ("user", "b"), ("user", "b")]})
    assert prefix_nodes(turns.limit(0)).count() == 0


def test_range_minimum_and_its_reach():
    draw = np.random.default_rng(4)
    values = draw.integers(0, 5, 37)
    table = RangeMinimum(values)
    first = draw.integers(0, 37, 200)
    last = np.minimum(first + draw.integers(0, 37, 200), 36)
    assert table.least(first, last).tolist() == [values[a:b + 1].min() for a, b in zip(first, last)]
    for place in range(37):
        for depth in range(6):
            on = next((k for k in range(place, 37) if values[k] < depth), 37)
            back = next((k for k in range(place, -1, -1) if values[k] < depth), -1)
            where = np.array([place]), np.array([depth])
            assert (table.reach(*where, 1)[0], table.reach(*where, -1)[0]) == (on, back)
