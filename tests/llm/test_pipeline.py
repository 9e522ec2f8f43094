"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small, documents, odd_docs):
    docs, kept = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == documents.columns, name
        left = docs.count()
        assert 0.7 * kept <= left <= kept, name
        kept = left
    odd = corpus_pipeline.one_of_each(spark, odd_docs, small)
    assert odd.where("doc_id = 4").count() == 1 and odd.where("doc_id is null").count() == 1


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, small):
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcd"}
    rows = [(3, texts["a"]), (7, texts["a"]), (7, texts["b"]), (8, texts["c"]), (8, texts["d"]), (8, texts["d"])]
    left = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), small).collect()
    assert sorted(r.text for r in left) == sorted(texts.values())


def test_copies_without_an_id_leave_one_row(spark, small):
    text, other = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(None, text), (None, text), (None, text + " more"), (None, other), (5, other)]
    left = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), small).collect()
    assert len(left) == 2 and {r.text[0] for r in left} == {"a", "b"}


def test_run(spark, small):
    rows = corpus_pipeline.run(spark, small)
    assert rows.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0 and rows.count() > 100
