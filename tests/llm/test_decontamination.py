"""Benchmark items in documents: verbatim, reworded, and absent."""

import random

from chartwise.llm.decontamination import common_subsequence, contaminated_documents
from llm_data import DATA
from llm_tables import WORDS, prose, table


def item(seed: int) -> str:
    """A made-up question of words that are rare in the documents."""
    draw = random.Random(1000 + seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(draw.randint(12, 40)))


def test_subsequence_equals_the_table_method():
    draw = random.Random(3)
    for _ in range(200):
        a, b = (draw.choices(range(6), k=draw.randint(1, 70)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            before = row[:]
            for k, y in enumerate(b):
                row[k + 1] = before[k] + 1 if x == y else max(before[k + 1], row[k])
        assert common_subsequence(a, b) == row[-1]


def test_planted_items_are_found_and_clean_documents_left_alone(spark):
    items = {k: item(k) for k in range(30)}
    reworded = {}
    for k in range(10):
        words, draw = items[k].split(), random.Random(k)
        for _ in range(len(words) // 8):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        reworded[k] = " ".join(words)
    texts = [prose(k, 200) for k in range(100)] + [f"{prose(k, 90)} {items[k].upper()}, {prose(k + 500, 70)}" for k in range(20)] \
        + [f"{prose(k, 90)} {reworded[k]} {prose(k + 600, 70)}" for k in range(10)]
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (None, "x")], "item_id long, text string")
    rows = contaminated_documents(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(100 + k, k) for k in range(20)} | {(120 + k, k) for k in range(10)}


def test_every_verbatim_item_of_the_tables(spark):
    docs, items = spark.read.parquet(f"{DATA}/documents.parquet"), spark.read.parquet(f"{DATA}/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()}
    questions = items.collect()
    truth = {(d.doc_id, q.item_id) for d in docs.select("doc_id", "text").collect() for q in questions if q.text in d.text}
    assert truth and truth <= found


def test_odd_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, item(1))], "item_id long, text string")
    assert contaminated_documents(odd_documents, benchmark).count() == 0
    assert contaminated_documents(no_documents, benchmark).count() == 0
    assert contaminated_documents(odd_documents, benchmark.limit(0)).count() == 0
