"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, texts = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.columns == columns
        if name == "language":
            assert docs.where("text IS NULL").isEmpty() and docs.count() >= 0.9 * texts
        if name == "near_duplicates":
            assert docs.count() == docs.select("doc_id").distinct().count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_accept_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0


def test_documents_without_language_labels_stay(spark, odd_dir):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "42", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, docs, odd_dir).collect()] == [1]


def test_documents_without_a_clear_language_go(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = docs.where("text IS NOT NULL").count()
    assert corpus_pipeline.identify_language(spark, docs, small_dir).count() >= 0.95 * texts
    monkeypatch.setattr(corpus_pipeline, "MIN_LANGUAGE_SCORE", 1.01)
    assert corpus_pipeline.identify_language(spark, docs, small_dir).count() == 0
