"""Count the tokens of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens; the distinct ones of a batch are held as one
ragged numpy array. In each step every pre-token merges its lowest-ranked pair
at the same time, until none can merge. What is left are its tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus

MAX_TOKENS = 512
VOCABULARY_FILE = "byte_bpe_50k.json"
# Pre-tokens remembered by a worker, which bounds its memory.
REMEMBERED = 1_000_000

# How byte-level vocabularies of this kind cut a text.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Below this character all Unicode versions agree on letters and numbers.
_SETTLED = "԰"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    names = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [names[b] for b in range(256)]


class Merger:
    """Merges the symbols of many byte strings at once by a vocabulary's merge ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.width = max(vocabulary.values()) + 1
        self.first = np.array([vocabulary[c] for c in _byte_characters()], np.int64)
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def lengths(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each non-empty piece."""
        out = np.array([len(p) for p in pieces], np.int64)
        symbols = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), out)
        never = len(self.made)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), never - 1)
            rank = np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.order[at], never)
            rank = np.append(rank, never)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(owner)))
            chosen = (rank == np.repeat(lowest, sizes)) & (rank < never)
            # In a run like "aaa" the pairs overlap: take every other one from the left.
            places = np.flatnonzero(chosen)
            if not len(places):
                break
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            offset = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[offset % 2 == 0]
            symbols[places] = self.made[rank[places]]
            out -= np.bincount(owner[places], minlength=len(out))
            active = np.repeat(lowest < never, sizes)  # the others are done
            active[places + 1] = False
            symbols, owner = symbols[active], owner[active]
        return out


class Counter:
    """Counts tokens as the vocabulary file's own library does, special strings included."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        self.merger = Merger(model["model"]["vocab"], model["model"]["merges"])
        self.cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        special = [t["content"] for t in model["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.numbers: dict[str, int] = {}
        self.sizes = np.zeros(0, np.int64)

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or max(text) < _SETTLED:
            return _PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.cut(text)]

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.sizes = {}, np.zeros(0, np.int64)
        number, new = self.numbers, []
        extra, found = [], []
        for text in texts:
            parts = self.special.split(text or "") if self.special else [text or ""]
            extra.append(len(parts) - 1)
            indexes = []
            for piece in (p for part in parts if part for p in self.pieces(part)):
                k = number.get(piece)
                if k is None:
                    k = number[piece] = len(number)
                    new.append(piece.encode("utf-8"))
                indexes.append(k)
            found.append(np.array(indexes, np.int64))
        if new:
            self.sizes = np.concatenate([self.sizes, self.merger.lengths(new)])
        return [n + int(self.sizes[k].sum()) for n, k in zip(extra, found, strict=True)]


@lru_cache(maxsize=1)
def _counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = MAX_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every text.

    ``vocabulary`` is the path of a byte-level BPE file that every machine can
    read. One row per input row; a null text counts as empty: 0 bytes, 0 tokens.
    """
    rows = docs.select("doc_id", "text")

    def count(batches):
        counter = _counter(vocabulary)
        for batch in batches:
            texts = batch.column("text")
            sizes = [n for k in range(0, len(texts), 1000) for n in counter.count(texts[k:k + 1000].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.compute.binary_length(texts.cast(pa.binary())).cast(pa.int64()).fill_null(0),
                 pa.array(sizes, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents; the vocabulary lies in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(corpus.table(spark, base_dir, "documents"), path)
