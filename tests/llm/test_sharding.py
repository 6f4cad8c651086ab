"""Shards: equal sizes, gapless slots, and the corpus's mixture in each."""

from collections import Counter

from chartwise.llm.sharding import assign_shards, write_shards
from llm_tables import prose, table


def test_shards_are_equal_and_hold_the_mixture(spark):
    docs = table(spark, [str(k) for k in range(1000)]).selectExpr(
        "doc_id", "text", "IF(doc_id % 10 < 7, 'hot', IF(doc_id % 10 < 9, NULL, 'rare')) AS source")
    rows = assign_shards(docs, 8).select("row.*", "shard", "slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(125))
        mixture = Counter(r.source for r in own)
        assert abs(mixture["hot"] - 87.5) <= 2 and abs(mixture[None] - 25) <= 2 and abs(mixture["rare"] - 12.5) <= 2


def test_any_number_of_rows(spark, odd_documents, no_documents):
    sizes = Counter(r.shard for r in assign_shards(odd_documents.union(odd_documents), 5).collect())
    assert sum(sizes.values()) == 28 and max(sizes.values()) - min(sizes.values()) <= 1
    assert assign_shards(no_documents).count() == 0
    assert [(r.shard, r.slot) for r in assign_shards(odd_documents.limit(1)).collect()] == [(0, 0)]


def test_written_shards_hold_whole_rows(spark, tmp_path):
    docs = table(spark, [prose(k) for k in range(40)]).select("doc_id", "text", "source")
    write_shards(docs, str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.groupBy("shard").count().select("count").distinct().collect()[0][0] == 10
    assert sorted(back.select("row.doc_id", "row.text").collect()) == sorted(docs.select("doc_id", "text").collect())
