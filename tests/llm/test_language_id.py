"""Language identification on texts that it has not seen."""

from chartwise.llm.language_id import document_languages, predict_language, train_language_network
from llm_data import DATA


def test_held_out_accuracy(spark):
    rows = document_languages(spark, DATA).join(spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = rows.filter("held_out").collect()
    assert held and sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_have_no_language(spark, odd_documents, odd_texts, no_documents):
    network, languages = train_language_network(odd_documents)
    rows = {r.doc_id: r for r in predict_language(odd_documents, network, languages).collect()}
    assert len(rows) == len(odd_texts)
    for k, text in enumerate(odd_texts):
        assert rows[k].lang_pred == ("en" if any(c.isalpha() for c in text or "") else "und")
    assert predict_language(no_documents, *train_language_network(no_documents)).count() == 0
