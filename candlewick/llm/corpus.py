"""Reading the corpus tables and turning text into words, shared by the operations."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

# Runs of digits, letters a-z and anything outside ASCII. On lower-cased
# UTF-8 bytes every character outside ASCII is made of bytes from 0x80 up.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

_MIX = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 with A-Z in lower case; none for null."""
    # bytes.lower changes A-Z only, which is what word matching wants.
    return _WORD.findall(text.encode("utf-8").lower()) if text else []


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers so that equal inputs stay equal and others spread."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if len(word_hashes) == 0:
        return word_hashes
    size = min(size, len(word_hashes))
    out = np.zeros(len(word_hashes) - size + 1, np.uint64)
    for k in range(size):
        out = scramble(out + _MIX + word_hashes[k:k + len(out)])
    return np.unique(out)
