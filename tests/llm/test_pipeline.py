"""The corpus pipeline, stage by stage, on a few made-up documents."""

import corpus_pipeline
import pytest
from llm_tables import SCHEMA, prose, table


def test_each_stage_decides_on_what_the_last_one_left(spark, tmp_path):
    question = "zedor-kelim varuk-mitip sones-lobad tizel-nuvul rador-kepat milim-zeruk sodor-tinus vunes-balom kelor-midas"
    texts = [prose(k, 100) for k in range(40)]
    texts += [texts[3], "too short", f"{prose(50, 60)} {question} {prose(51, 60)}", f"{prose(52, 60)} password=made0up0value {prose(53)}"]
    base = str(tmp_path / "tables")
    table(spark, texts).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{base}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, base)
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = set(range(len(texts)))
    assert left == [everything - {41}, everything - {40, 41}, everything - {40, 41, 42}, everything - {40, 41, 42}]
    assert "[secret]" in docs.filter("doc_id = 43").first().text
    encoded = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in encoded.collect()} == left[-1]


QUESTION = "dorel-simat kavun-pelor mitas-zolek runav-bidol selum-tarik novel-dukas piram-lotuz gavel-nisor"


@pytest.fixture
def rows_without_good_ids(spark, tmp_path):
    """Made-up rows: null ids, one id on two texts, repeated rows, a null text, one very long text."""
    texts = {"a": prose(70, 90), "b": prose(71, 90), "c": prose(72, 90), "long": prose(73, 60_000), "short": "too short",
             "item": f"{prose(74, 60)} {QUESTION} {prose(75, 60)}", "null": None}
    rows = [(None, "a"), (None, "b"), (5, "a"), (5, "c"), (5, "c"), (6, "c"), (None, "b"), (7, "long"), (None, "short"), (5, "short"),
            (None, "item"), (5, "item"), (None, "null"), (5, "null")]
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    named = {text: name for name, text in texts.items()}
    docs = spark.createDataFrame([(i, texts[t], None, None, None, "x", 1, 1, "y") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path), lambda out: sorted(
        ((r.doc_id, named[r.text]) for r in out.collect()), key=str)


def test_stages_tell_rows_apart_without_ids(spark, rows_without_good_ids):
    docs, base, named = rows_without_good_ids
    every = named(docs)
    good = named(corpus_pipeline.keep_good_quality(spark, docs, base))
    texts = {text for _, text in good}
    # All rows of a text share its fate.
    assert good == [r for r in every if r[1] in texts] and {"a", "b", "c"} <= texts and not {"short", "null"} & texts
    assert named(corpus_pipeline.drop_benchmark_items(spark, docs, base)) == [r for r in every if r[1] != "item"]
    assert named(corpus_pipeline.keep_one_of_each_group(spark, docs, base)) == sorted(
        [(5, "a"), (None, "b"), (5, "c"), (7, "long"), (5, "short"), (5, "item"), (5, "null")], key=str)


def test_empty_tables_stay_empty(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
