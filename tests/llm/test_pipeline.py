"""The corpus pipeline from end to end, and every operation on empty tables. All rows are made up."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from candlewick.llm import html_text, language, licences, near_text, near_vectors, surrogates, token_counts, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("river town window yellow market engine music garden letter winter silver paper forest bridge story kitchen "
         "doctor summer mountain teacher").split()


def _text(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=40)) + "."


def _write(spark, folder, documents, benchmark, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_keeps_what_training_may_use(spark, tmp_path):
    clean = [(k, _text(k), "en", "web", 1) for k in range(1, 61)]
    odd = [(101, _text(1), "en", "web", 1), (102, f"{_text(500)} {_text(501)}", "en", "web", 1),
           (103, None, None, None, None), (104, "123 456", "en", "web", 1),
           (105, f"{_text(600)} Write to jane.miller@mail.example now.", "en", "web", 1)]
    _write(spark, tmp_path, clean + odd, [(1, _text(500)), (2, None)], [(k, 5, 0) for k in range(1, 41)])
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {*range(1, 61), 105}  # no copy, no benchmark passage, no text without a language
    assert all(kept[k] == _text(k) for k in range(1, 61))
    assert "jane.miller" not in kept[105] and kept[105].startswith(_text(600))


def test_operations_accept_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCUMENTS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    for found in (licences.train(docs).scan(docs), html_text.extract(pages), token_counts.count_tokens(docs, vocabulary),
                  warc.archive(pages, str(tmp_path / "archive")), surrogates.replace_entities(docs),
                  language.predict(docs, language.train(docs)), near_text.one_of_each(docs),
                  near_vectors.near_copies(vectors)):
        assert found.isEmpty()


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    _write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
