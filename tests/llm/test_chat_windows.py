"""Windows of conversations read back, and checked against their limits."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise.llm import chat_windows
from chartwise.llm.chat_windows import (choose_spans, conversation_digests, escape, format_conversations, read_turns,
                                        unescape)
from chartwise.llm.token_counts import read_vocabulary
from llm_tables import prose

SCHEMA = "conv_id long, turn long, role string, text string, window long, tokens string"
CONTROL = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[",
           "|", "\\", "<\\|", "s>", "é", "\n", "ok"]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


def digests(rows) -> dict:
    """Expected digests of made-up turns (conv_id, turn, role, text)."""
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn, role != "system", role or "", text or ""))
    found = {}
    for conv, turns in conversations.items():
        turns = [(t[3], t[4]) for t in sorted(turns, key=lambda t: (t[0], t[1] or 0, *t[2:]))]
        learned = "".join(text for role, text in turns if role == "assistant")
        found[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                       len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return found


def read_back(windows) -> dict:
    return {r[0]: tuple(r[1:5]) for r in conversation_digests(windows).collect()}


def test_escaped_texts_hold_no_control_string_and_come_back(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(CONTROL, k=draw.randint(0, 12))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).collect()
    for r in rows:
        assert unescape(r.e) == r.t
        assert not any(c in r.e for c in CONTROL[:9]) and "<|" not in r.e


def test_spans_fill_the_room_and_repeat_what_fits():
    draw = np.random.default_rng(5)
    for _ in range(300):
        tokens = draw.integers(3, 60, draw.integers(1, 40))
        spans = choose_spans(tokens, 0, 100, 30, 2)
        assert [s[1] for s in spans] == [0] + [s[2] for s in spans[:-1]] and spans[-1][2] == len(tokens)
        for past, begin, end in spans:
            assert tokens[past:end].sum() <= 100 and tokens[past:begin].sum() <= 30 and begin - past <= 2
            assert end == len(tokens) or tokens[past:end + 1].sum() > 100


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.json")


def made_up(seed: int) -> list[tuple]:
    """Made-up chats, some with a system turn or control strings in their texts."""
    draw, rows = random.Random(seed), []
    for conv in range(60):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", prose(conv, 20)))
        rows += [(conv, k, ("user", "assistant")[k % 2], prose(conv * 100 + k, draw.randint(0, 120)) + draw.choice(CONTROL))
                 for k in range(1, draw.randint(2, 12))]
    draw.shuffle(rows)
    return rows


def test_windows_keep_the_limits_and_give_every_turn_back(spark, vocabulary):
    rows = made_up(1)
    windows = format_conversations(table(spark, rows), vocabulary, budget=500, history_tokens=200, history_turns=2).cache()
    assert read_back(windows) == digests(rows)
    assert windows.count() > 100
    for w in windows.collect():
        turns = read_turns(w.text)
        assert w.n_tokens <= 500 or len(turns) - w.n_repeated == 1
        assert w.n_repeated <= 3 and (w.window > 0 or w.n_repeated == 0)
        if w.conv_id % 3 == 0:
            assert turns[0] == ("system", prose(w.conv_id, 20))
        assert len(w.loss_starts) == sum(role == "assistant" for role, _ in turns[w.n_repeated:])


def test_long_conversations_are_split_and_keep_system_turn_and_history(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(chat_windows, "STRETCH", 8)
    rows = [(1, k, "system" if k == 0 else ("user", "assistant")[k % 2], f"turn {k}") for k in range(50)]
    rows += [(2, k, ("user", "assistant")[k % 2], f"turn {k}") for k in range(-20, 20)]
    windows = format_conversations(table(spark, rows), vocabulary, budget=40).cache()
    assert read_back(windows) == digests(rows)
    for w in windows.collect():
        turns = read_turns(w.text)
        if w.conv_id == 1:
            assert turns[0] == ("system", "turn 0")
        if w.stretch > 0:
            assert w.n_repeated > (w.conv_id == 1)


def test_turns_held_back_change_nothing(spark, vocabulary, monkeypatch):
    rows = [(1, 0, ("user", "assistant", "system")[k % 3], f"turn {k}") for k in range(300)]
    whole = format_conversations(table(spark, rows), vocabulary, budget=60).collect()
    monkeypatch.setattr(chat_windows, "HELD_TOKENS", 100)
    build = chat_windows.stretch_windows
    turns = [(2, f"r{k % 3}", f"t{k}", 5 + k % 11) for k in range(300)]
    held = list(build(turns, 60, 20, 2))
    monkeypatch.setattr(chat_windows, "HELD_TOKENS", 1 << 20)
    assert held == list(build(turns, 60, 20, 2))
    assert sum(len(read_turns(w.text)) - w.n_repeated for w in whole) == 300


def test_odd_rows(spark, vocabulary):
    rows = [(1, None, "user", "first"), (1, 3, "assistant", None), (1, 3, "assistant", None), (1, 1, None, "x" * 9000),
            (2, 0, "system", "alone"), (None, 0, "a\nb", "[INST]"), (3, 0, "assistant", "é日😀 " * 50), (3, -5, "system", "")]
    windows = format_conversations(table(spark, rows), vocabulary)
    assert read_back(windows) == digests(rows)
    assert format_conversations(table(spark, rows).limit(0), vocabulary).count() == 0
