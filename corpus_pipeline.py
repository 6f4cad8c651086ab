"""Prepares a corpus for language-model training, stage by stage.

Each stage takes all rows that the one before it left, is written as Parquet
and read again, so a stopped run loses one stage at most. The stages drop
documents of low quality, all but one of each group of near duplicates, and
documents that hold benchmark items; they mask secrets, and encode what is
left. Null and empty texts go with the low quality. Rows may lack an id, share
one or occur several times; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.decontamination import contaminated_documents
from chartwise.llm.near_duplicates import duplicate_groups
from chartwise.llm.perplexity import quality_rules
from chartwise.llm.secret_scan import mask_secrets
from chartwise.llm.token_counts import read_vocabulary
from chartwise.llm.word_bpe import encode_texts
from chartwise.session import materialize, work_dir


#: Hashed rows that a broadcast table can hold, whatever the size of the corpus.
SLOTS = 1 << 20


def row_key() -> Column:
    """Tells rows apart by id and text, as an id may be null or stand on several texts."""
    return F.xxhash64("doc_id", "text")


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's key in place of its id, so that results can be traced to rows."""
    return docs.withColumn("doc_id", row_key())


def split_rows(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose key is in ``keys`` (one column), and all others.

    Hashed keys tell during the scan that most rows have no match; only the
    rest is shuffled for the exact join, so whole texts mostly stay where they are.
    """
    keys = materialize(keys.toDF("_row").distinct())
    slot = F.pmod("_row", F.lit(SLOTS)).alias("_slot")
    slots = F.broadcast(keys.select(slot).distinct())
    keyed = docs.withColumn("_row", row_key()).select("*", slot)
    near = keyed.join(slots, "_slot", "left_semi")
    others = keyed.join(slots, "_slot", "left_anti").unionByName(near.join(keys, "_row", "left_anti"))
    return near.join(keys, "_row", "left_semi").select(docs.columns), others.select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, each repeat of a row too."""
    return split_rows(docs, quality_rules(by_row(docs)).filter("not kept").select("doc_id"))[1]


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, null last.

    Of a row that occurs several times, one stays.
    """
    rows = docs.select("doc_id", row_key().alias("row")).groupBy("row").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    groups = duplicate_groups(by_row(docs)).distinct().toDF("row", "group")
    rows = materialize(rows.join(groups, "row"))
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("first"))
    rows = materialize(rows.join(first, "group").select("row", "n", (F.col("row") == F.col("first")).alias("stays")))
    single = split_rows(docs, rows.filter("not stays or n > 1").select("row"))[1]
    repeated = split_rows(docs, rows.filter("stays and n > 1").select("row"))[0]
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table, each repeat of a row too."""
    found = contaminated_documents(by_row(docs), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return split_rows(docs, found.select("doc_id"))[1]


def mask_found_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return encode_texts(docs, read_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("secret scan", mask_found_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    out = work_dir(spark, "corpus_pipeline")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{out}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
