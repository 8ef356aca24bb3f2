"""Identify the language of texts with a string-kernel classifier.

Two texts are alike by the share of character n-grams of one to four letters
that occur in both (a blended-spectrum presence kernel). A sample of texts
serves as Nyström landmarks; kernel ridge regression, one language against the
rest, learns from the landmark similarities. Scoring a batch of texts is two
matrix products.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import corpus

# Bounds of the labelled sample that the classifier learns from, per language.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 1e-3
UNDETERMINED = "und"
LEAST_SCORE = 0.4

LONGEST = 4  # letters in an n-gram
BUCKETS = 1 << 14
_SPREAD, _SHIFT = np.uint32(2654435769), np.uint32(32 - 14)
_BATCH_CELLS = 1 << 22  # presence cells in memory at once
_SPACE = 32


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _letters(text: str) -> np.ndarray:
    """Lower-case code points with each run of other characters as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.concatenate([[_SPACE], np.where(letter, codes, _SPACE)[keep], [_SPACE]]).astype(np.uint32)


def presence(texts: list[str | None]) -> np.ndarray:
    """Which hashed n-grams occur in each whole text, as unit vectors; a text without letters is zero."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for k, text in enumerate(texts):
        codes = _letters(text or "")
        if not (codes != _SPACE).any():
            continue
        value = np.zeros(len(codes), np.uint32)
        for order in range(1, LONGEST + 1):
            if len(codes) < order:
                break
            value = (value[:len(codes) - order + 1] + codes[order - 1:]) * _SPREAD
            out[k, value >> _SHIFT] = 1
        out[k] /= np.sqrt(out[k].sum())
    return out


@dataclass
class Classifier:
    """Landmark vectors and one column of weights per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    sharpness: float

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language and a score from 0 to 1 of each text; ``und`` and 0 without letters."""
        out: list[tuple[str, float]] = []
        step = max(1, _BATCH_CELLS // BUCKETS)
        for k in range(0, len(texts), step):
            x = presence(texts[k:k + step])
            margins = self.sharpness * (_with_one(x @ self.landmarks.T) @ self.weights)
            shares = np.exp(margins - margins.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            best = shares.argmax(axis=1)
            empty = ~x.any(axis=1)
            out += [(UNDETERMINED, 0.0) if none else (self.languages[b], float(s[b]))
                    for none, b, s in zip(empty, best, shares, strict=True)]
        return out


def _with_one(kernel: np.ndarray) -> np.ndarray:
    return np.hstack([kernel, np.ones((len(kernel), 1), kernel.dtype)])


def fit(labelled: list[tuple[str, str]], landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = RIDGE) -> Classifier:
    """Learn from (text, language) rows; the first ``landmarks`` rows of each language are the landmarks.

    Whole texts and their first words are both learnt from, so that short
    texts are recognised as well. Without rows every text is undetermined.
    """
    labelled = [(t, label) for t, label in labelled if any(c.isalpha() for c in t)]
    languages = sorted({label for _, label in labelled})
    if not languages:
        return Classifier([UNDETERMINED], np.zeros((1, BUCKETS), np.float32), np.zeros((2, 1), np.float32), 1.0)
    seen = dict.fromkeys(languages, 0)
    chosen = []
    for text, label in labelled:
        if seen[label] < landmarks:
            chosen.append(text)
        seen[label] += 1
    points = presence(chosen)
    rows = [(part, label) for t, label in labelled for part in (t, " ".join(t.split()[:4]))]
    blocks = [_with_one(presence([t for t, _ in rows[k:k + 500]]) @ points.T) for k in range(0, len(rows), 500)]
    kernel = np.vstack(blocks).astype(np.float64)
    index = np.array([languages.index(label) for _, label in rows])
    targets = np.where(index[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Each language counts the same, however many rows it has.
    weight = 1 / np.bincount(index, minlength=len(languages))[index]
    # Ridge regression in the space that the landmarks span.
    between = np.zeros((kernel.shape[1],) * 2)
    between[:-1, :-1] = points @ points.T
    moment = kernel.T @ (kernel * weight[:, None])
    weights = np.linalg.lstsq(moment + ridge * (between + 1e-3 * np.eye(len(between))),
                              kernel.T @ (targets * weight[:, None]), rcond=None)[0]
    return Classifier(languages, points, weights.astype(np.float32), 4.0)


def held_out() -> F.Column:
    """Documents that no classifier learns from: a third, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Classifier:
    """A classifier from at most ``per_language`` labelled rows of each language, never held-out ones.

    The sample is the rows with the smallest hashes, so it does not depend on
    how the table is stored. Rows with a null id, text or language are not used;
    of rows with the same id and language one is.
    """
    usable = docs.where("doc_id is not null and text is not null and lang is not null").where(~held_out())
    # Ids first: texts are only fetched for the sample. The bound leaves about twice the needed rows of each
    # language to rank, however large the table is.
    place = F.xxhash64("doc_id") / float(1 << 64) + 0.5
    bounds = usable.groupBy("lang").agg(((2 * per_language + 100) / F.count("*")).alias("bound"))
    few = usable.select("doc_id", "lang").join(F.broadcast(bounds), "lang").where(place <= F.col("bound")).distinct()
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = few.select("doc_id", "lang", F.row_number().over(by_hash).alias("rank")).where(
        F.col("rank") <= per_language).orderBy("rank", "lang").collect()
    ids = [r["doc_id"] for r in picked]
    rows = usable.where(F.col("doc_id").isin(ids)).groupBy("doc_id", "lang").agg(
        F.min("text").alias("text")).collect() if ids else []
    order = {d: n for n, d in enumerate(ids)}
    rows = sorted(rows, key=lambda r: (order[r["doc_id"]], r["lang"], r["text"]))
    return fit([(r["text"], r["lang"]) for r in rows])


def predict(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id, lang_pred and score of every text; one row per input row.

    A text that is null or has no letters is ``und`` with score 0.
    """
    rows = docs.select("doc_id", "text")
    sent = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches):
        for batch in batches:
            found = sent.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, lang_pred string, score double")


def with_language(docs: DataFrame, classifier: Classifier, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``least_score``, unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(classifier)

    def keep(batches):
        for batch in batches:
            found = sent.value.predict(batch.column("text").to_pylist())
            yield batch.filter(pa.array([x != UNDETERMINED and s >= least_score for x, s in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of all documents, and which of them no training has seen."""
    docs = corpus.table(spark, base_dir, "documents")
    return predict(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
