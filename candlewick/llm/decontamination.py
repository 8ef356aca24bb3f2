"""Find and remove documents that repeat passages of a benchmark.

Each task sorts the word suffixes of a shard of documents into a suffix array
and binary-searches every suffix of the benchmark items in it. That gives the
places where a document repeats an item verbatim. Each such passage is then
searched among the sorted suffixes of the items for the longest match in it.
The documents are read once and never shuffled.

The benchmark is the stated query set. It is sent to the tasks in blocks of
bounded size, so a benchmark of any size works.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus
from candlewick.session import reliable

WINDOW = 10
BLOCK_BYTES = 32_000_000

_MATCH = "struct<words: long, doc_word: long, item_id: long, item_word: long>"
_FOUND = f"n_words long, n_hit long, longest {_MATCH}, spans array<array<long>>, items array<long>"
_MATCH_TYPE = pa.struct([(name, pa.int64()) for name in ("words", "doc_word", "item_id", "item_word")])


def suffix_order(stream: np.ndarray) -> np.ndarray:
    """Where the suffixes of an array start, in the order of the suffixes."""
    rank = np.unique(stream, return_inverse=True)[1].astype(np.int64)
    size, step = len(rank), 1
    while True:
        # Ranks by the first ``step`` values become ranks by twice as many.
        after = np.zeros(size, np.int64)
        after[:max(size - step, 0)] = rank[step:] + 1
        pairs = rank * (size + 1) + after
        order = np.argsort(pairs, kind="stable")
        rank[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[:1]]) != 0)
        if not size or rank[order[-1]] == size - 1:
            return order
        step *= 2


def _match(size: int, doc_word: int, item_id: int | None, item_word: int) -> dict[str, int | None]:
    return {"words": size, "doc_word": doc_word, "item_id": item_id, "item_word": item_word}


class QueryBlock:
    """The windows of some benchmark items, ready to be searched in a suffix array.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. Words that no item uses never match.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[bytes, set[int | None]] = {}
        lengths = {}
        self.short: dict[bytes, int | None] = {}
        streams, self.item_ids, self.starts, at = [np.zeros(0, np.uint32)], [], [], 0
        # By id, null last: of equal matches the one in the smallest item is found.
        for item_id, text in sorted(items, key=lambda i: (i[0] is None, i[0] or 0, i[1] or "")):
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                            for w in corpus.words(text)], ">u4")
            if len(ids) < window:
                self.short.setdefault(ids.tobytes(), item_id)
            self.item_ids.append(item_id)
            self.starts.append(at)
            streams += [ids, np.zeros(1, np.uint32)]  # a match never crosses items
            at += len(ids) + 1
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if size else 0):
                key = ids[start:start + size].tobytes()
                owners.setdefault(key, set()).add(item_id)
                lengths[key] = size
        self.keys = sorted(owners)
        self.sizes = np.array([lengths[k] for k in self.keys], np.int64)
        self.owners = [owners[k] for k in self.keys]
        width = 4 * window
        self.low = np.array(self.keys, f"S{width}")
        self.high = np.array([k.ljust(width, b"\xff") for k in self.keys], f"S{width}")
        stream = np.concatenate(streams)
        self.suffixes = suffix_order(stream)
        self.stream = stream.astype(">u4").tobytes()

    def search(self, texts: list[str | None]) -> list[tuple[int, list[list[int]], list[int | None]]]:
        """For each text: its word count, the spans [first, end) of hit words, and the item ids."""
        known = self.vocabulary.get
        parts, starts, at = [], [], 0
        counts = []
        for text in texts:
            found = corpus.words(text)
            ids = np.fromiter((known(w, 0) for w in found), np.uint32, len(found))
            counts.append(len(found))
            starts.append(at)
            parts += [ids, np.zeros(1, np.uint32)]  # a match never crosses documents
            at += len(found) + 1
        results = [(n, [], []) for n in counts]
        if not self.keys or not at:
            return results
        stream = np.concatenate([*parts, np.zeros(self.window, np.uint32)])
        suffixes, places = self._suffix_array(stream)
        first = np.searchsorted(suffixes, self.low, "left")
        last = np.searchsorted(suffixes, self.high, "right")
        edges = np.array([*starts, at])
        edge = np.zeros(at + 1, np.int64)
        owners: dict[int, set] = {}
        for k in np.flatnonzero(last > first):
            hits = places[first[k]:last[k]]
            np.add.at(edge, hits, 1)
            np.add.at(edge, hits + self.sizes[k], -1)
            for doc in np.unique(np.searchsorted(edges, hits, "right") - 1):
                owners.setdefault(int(doc), set()).update(self.owners[k])
        covered = np.concatenate([[0], np.cumsum(edge) > 0, [0]]).astype(np.int8)
        turns = np.flatnonzero(np.diff(covered))
        for begin, end in zip(turns[::2], turns[1::2], strict=True):
            doc = int(np.searchsorted(edges, begin, "right") - 1)
            results[doc][1].append([int(begin - edges[doc]), int(end - edges[doc])])
        for doc, ids in owners.items():
            results[doc][2].extend(sorted(i for i in ids if i is not None))
        return results

    def longest_match(self, text: str | None, spans: list[list[int]]) -> dict[str, int | None] | None:
        """The longest match of a text, whose hit words are in ``spans``, with an item, and where it starts in both.

        A match has at least a window of words. Of equally long ones it is the
        first in the text, then that in the smallest item id, then the first in
        the item.
        """
        found = corpus.words(text) if spans else []
        runs = [(begin, np.array([self.vocabulary[w] for w in found[begin:end]], ">u4").tobytes())
                for begin, end in spans]
        best, place, suffixes = self.window - 1, 0, range(0)
        for begin, run in runs:
            for start in range(0, len(run), 4):
                # Only longer matches count, so the length grows in doubled steps, then in halved ones.
                step = 1
                while step:
                    to = start + 4 * (best + step)
                    hits = self._holding(run[start:to]) if to <= len(run) else range(0)
                    if hits:
                        best, place, suffixes = best + step, begin + start // 4, hits
                        step *= 2
                    else:
                        step //= 2
        if suffixes:
            at = int(self.suffixes[suffixes.start:suffixes.stop].min())
            item = bisect_right(self.starts, at) - 1
            return _match(best, place, self.item_ids[item], at - self.starts[item])
        for size in range(self.window - 1, 0, -1):
            for begin, run in runs:
                for start in range(0, len(run) - 4 * size + 1, 4):
                    if run[start:start + 4 * size] in self.short:
                        return _match(size, begin + start // 4, self.short[run[start:start + 4 * size]], 0)
        return None

    def _holding(self, run: bytes) -> range:
        """The places in the order of suffixes whose suffix starts with ``run``."""
        def head(at: int) -> bytes:
            return self.stream[4 * at:4 * at + len(run)]

        first = bisect_left(self.suffixes, run, key=head)
        return range(first, bisect_right(self.suffixes, run, lo=first, key=head))

    def _suffix_array(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes (their first ``window`` words as bytes) and where they start.

        Suffixes that meet an unknown word before the shortest window ends
        can match nothing and are left out.
        """
        shortest = int(self.sizes.min())
        unknown = np.cumsum(stream == 0)
        usable = np.flatnonzero((unknown[shortest - 1:] - unknown[:len(unknown) - shortest + 1]
                                 + (stream[:len(unknown) - shortest + 1] == 0)) == 0)
        usable = usable[usable + self.window <= len(stream)]
        rows = stream.astype(">u4")[usable[:, None] + np.arange(self.window)]
        keys = np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        return keys[order], usable[order]


def query_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Iterator[QueryBlock]:
    """The benchmark (item_id, text) as query blocks of about ``block_bytes`` each."""
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield QueryBlock([(r["item_id"], r["text"]) for r in rows], window)


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every document, what it shares with the benchmark.

    Returns doc_id, n_words, n_hit (words inside any shared window),
    longest (the longest verbatim match with one item: its length in words, and
    how many words stand before it in the document and in the item; null without
    hits), spans ([first, end) word positions of all hit words) and items (ids of
    the items found, sorted).

    One row per input row, repeated rows included. A null or empty text has no
    words and no hits. An item with a null id still marks words as hit but is
    not listed. An empty benchmark marks nothing.
    """
    rows = docs.select("doc_id", "text", F.lit(None).cast(_MATCH).alias("longest"),
                       F.array().cast("array<array<long>>").alias("spans"), F.array().cast("array<long>").alias("items"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    for k, block in enumerate(query_blocks(benchmark, window, block_bytes)):
        if k:
            rows = reliable(rows)  # one block in a task's memory at a time
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches, sent=sent):
            for batch in batches:
                texts = batch.column("text").to_pylist()
                found = sent.value.search(texts)
                longest = [_longer(old, sent.value.longest_match(text, new[1])) for old, text, new in
                           zip(batch.column("longest").to_pylist(), texts, found, strict=True)]
                spans = [_union(old, new[1]) for old, new in
                         zip(batch.column("spans").to_pylist(), found, strict=True)]
                items = [sorted({*old, *new[2]}) for old, new in
                         zip(batch.column("items").to_pylist(), found, strict=True)]
                lengths = [[b - a for a, b in s] for s in spans]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "text": batch.column("text"),
                    "n_words": pa.array([x[0] for x in found], pa.int64()),
                    "n_hit": pa.array([sum(x) for x in lengths], pa.int64()),
                    "longest": pa.array(longest, _MATCH_TYPE),
                    "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                    "items": pa.array(items, pa.list_(pa.int64()))})

        rows = rows.mapInArrow(search, f"doc_id {id_type}, text string, {_FOUND}")
    return rows.drop("text")


def _union(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    """The union of two lists of [first, end) spans, touching spans joined."""
    if not a or not b:
        return a or b
    out: list[list[int]] = []
    for begin, end in sorted([*a, *b]):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def _longer(a: dict | None, b: dict | None) -> dict | None:
    """The longer of two matches; of equal ones the first in the document, then that in the smallest item."""
    return min((m for m in (a, b) if m), default=None,
               key=lambda m: (-m["words"], m["doc_word"], m["item_id"] is None, m["item_id"] or 0, m["item_word"]))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text shares no window with the benchmark, unchanged.

    Every column is kept as it is, whatever its name. Rows with a null or
    empty text stay.
    """
    for block in query_blocks(benchmark, window, block_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches, sent=sent):
            for batch in batches:
                found = sent.value.search(batch.column("text").to_pylist())
                yield batch.filter(pa.array([not spans for _, spans, _ in found], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark, with a digest of the items found."""
    found = overlaps(corpus.table(spark, base_dir, "documents"), corpus.table(spark, base_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "longest", "spans")
