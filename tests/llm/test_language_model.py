"""Log-probabilities: the unigram base by brute force, and the model's own laws."""

import math
from collections import Counter

import numpy as np
import pytest

from chartwise.llm.language_model import END, OUTCOMES, score_documents, train_log_bilinear
from llm_tables import WORDS, prose, table


def test_counts_and_base_score_equal_brute_force(spark, odd_documents, odd_texts):
    training = table(spark, [prose(k) for k in range(30)] + ["Line LINE the"])
    counts = Counter()
    for r in training.collect():
        counts.update([*r.text.lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in score_documents(odd_documents, training).collect()}
    assert len(rows) == len(odd_texts)
    for k, text in enumerate(odd_texts):
        tokens = [*(w.decode() for w in (text or "").encode().lower().split()), None]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert rows[k].base_score == pytest.approx(base) and rows[k].score < 0


def test_repeated_rows_are_scored_once_and_empty_tables_work(spark, no_documents):
    docs = table(spark, [prose(1), prose(2)])
    once, twice = (score_documents(d, docs).orderBy("doc_id").collect() for d in (docs, docs.union(docs)))
    assert [tuple(r) for r in once] == [pytest.approx(tuple(r)) for r in twice]
    assert score_documents(no_documents, docs).count() == 0
    assert score_documents(docs, no_documents).count() == 2


def test_every_context_has_a_distribution_that_follows_the_data():
    pairs = np.zeros((OUTCOMES, OUTCOMES))
    pairs[1, 2], pairs[2, 1], pairs[1, END], pairs[END, 1], pairs[3, 4], pairs[4, 3] = 900, 800, 100, 100, 500, 500
    chances = np.exp(train_log_bilinear(pairs))
    assert np.allclose(chances.sum(axis=1), 1)
    assert chances[1, 2] > 0.6 and chances[3, 4] > 0.6 and chances[3, 2] < 0.2


def test_unseen_text_with_word_order_is_likelier_than_under_the_base(spark):
    def sentence(start: int) -> str:
        return " ".join(WORDS[(start + 7 * k) % len(WORDS)] for k in range(start % 30 + 5))

    docs = table(spark, [sentence(k) for k in range(400)])
    rows = score_documents(docs.filter("doc_id % 7 = 2"), docs.filter("doc_id % 7 != 2")).collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)
