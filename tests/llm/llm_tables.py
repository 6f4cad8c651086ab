"""Builders of small made-up document tables."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, n long, shard int, spans string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "vu", "ze") for b in ("dor", "lim", "nes", "pat", "ruk")]


def prose(seed: int, words: int = 60) -> str:
    """Made-up sentences; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=words)) + "."


def table(spark, texts, lang="en"):
    """A documents table that also has columns named like those the operators make."""
    rows = [(k, text, lang, f"s{k % 3}", len(text or ""), "x", k, 1, "y") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
