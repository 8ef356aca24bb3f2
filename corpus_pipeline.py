"""Prepare a document table for training, stage by stage.

Each stage takes what its predecessor kept, and its result is written to the
shared folder before the next one starts, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import corpus, decontamination, language, mixing, near_text, surrogates
from candlewick.session import new_run_dir


def recognised_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.with_language(docs, language.train(docs))


def no_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_text.one_of_each(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.without_benchmark(docs, corpus.table(spark, base_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_entities(docs)


def mixed_domains(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the rate at which to read each document, and drop those not to be read."""
    labels = corpus.table(spark, base_dir, "labels").select("doc_id", mixing.labelled_domain().alias("domain"))
    return mixing.with_rates(docs, labels)


STAGES = [
    ("language", recognised_language),
    ("near_copies", no_near_copies),
    ("benchmark", no_benchmark_text),
    ("personal_data", no_personal_data),
    ("mixing", mixed_domains),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last stage's rows."""
    docs = corpus.table(spark, base_dir, "documents")
    folder = new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
