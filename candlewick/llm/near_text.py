"""Find near copies among all documents: similarity join of their word n-grams.

Texts with equal n-gram sets form one class and go on as one. Chosen-path
search finds candidates: in several runs every set is put in a bucket by one
sampled token (the smallest of its n-grams under a random order, which alike
sets share), and buckets that are too large are split again by further tokens.
All members of a bucket are compared by their sketches, block by block where
splits leave it large. The number of runs follows from the wanted recall. Candidate groups are then compared exactly on
their whole texts, so no reported link is below the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus, groups
from candlewick.session import new_run_dir, reliable

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995

TOKENS = 96  # sampled tokens in a sketch
SMALL_BUCKET = 200
DEPTH = 3  # splits at most; members of buckets still larger share that many tokens
MEETING = 1500  # members in a block of a larger bucket
SLACK = 0.18  # over four standard errors of a sketch's estimate
BLOCK = 800  # texts compared at once

_FACTORS = corpus.scramble(np.arange(1, TOKENS + 1)) | np.uint64(1)


class _WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def text_sets(texts: list[str | None], size: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each whole text."""
    known = _WordHashes()
    out = []
    for text in texts:
        found = corpus.words(text)
        out.append(corpus.shingle_hashes(np.fromiter(map(known.__getitem__, found), np.uint64, len(found)), size))
    return out


def sketch(members: np.ndarray) -> np.ndarray:
    """The smallest element of a set under each of ``TOKENS`` random orders."""
    lowest = np.full(TOKENS, 0xFFFFFFFF, np.uint64)
    for k in range(0, len(members), 4096):
        lowest = np.minimum(lowest, ((members[k:k + 4096, None] * _FACTORS) >> np.uint64(32)).min(axis=0))
    return lowest.astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """doc_id, set_id (equal for equal n-gram sets) and sketch of every text; both null without words."""
    def make(batches):
        for batch in batches:
            sets = text_sets(batch.column("text").to_pylist(), size)
            ids = [{"hash": int(np.bitwise_xor.reduce(corpus.scramble(s)).view(np.int64)), "size": len(s)}
                   if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.struct([("hash", pa.int64()), ("size", pa.int64())])),
                 pa.array([sketch(s) if len(s) else None for s in sets], pa.list_(pa.int32()))],
                ["doc_id", "set_id", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        make, "doc_id long, set_id struct<hash: long, size: long>, sketch array<int>")


def runs_needed(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair just at the threshold has shared a path of full depth with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def candidates(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (a, b) that connect all sets that may be alike; ``sets`` has doc_id and sketch."""
    rows = sets.select("doc_id", F.explode(F.sequence(
        F.lit(1).cast("long"), F.lit(runs_needed(similarity, recall)).cast("long"))).alias("path"))
    leaves = None
    for level in range(DEPTH):
        # Which token a path samples next depends on the path alone, so alike sets stay together.
        place = F.pmod("path", F.lit(TOKENS)).cast("int")
        rows = reliable(rows.join(sets, "doc_id").select(
            "doc_id", F.xxhash64("path", F.get("sketch", place)).alias("path")))
        shared = rows.groupBy("path").count().where("count > 1")
        sized = reliable(rows.join(shared, "path"))
        last = level == DEPTH - 1
        done = (sized if last else sized.where(F.col("count") <= SMALL_BUCKET)).select(
            "path", "doc_id", F.ceil(F.col("count") / MEETING).cast("int").alias("blocks"))
        leaves = done if leaves is None else leaves.union(done)
        rows = sized.where(F.col("count") > SMALL_BUCKET).select("doc_id", "path")
    least = similarity - SLACK
    # A bucket that stays large is cut into blocks, and each two blocks meet on their own: no member is left out.
    met = (leaves.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("doc_id", "own", F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other")).alias("pair")))

    def compare(batches):
        a, b, held = [], [], 0
        for table in groups.by_key(batches, "pair"):
            if table.num_rows < 2:
                continue
            ids, block = table["doc_id"].to_numpy(), table["own"].to_numpy()
            tokens = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
            # Members that are connected already count as one, so there are fewer links than members.
            root = ids[groups.roots(_alike_rows(tokens, block, least))]
            a.append(ids[ids != root])
            b.append(root[ids != root])
            held += len(a[-1])
            if held > 10_000:
                yield _links(a, b)
                a, b, held = [], [], 0
        if held:
            yield _links(a, b)

    return (met.join(sets, "doc_id").repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(compare, "a long, b long").distinct())


def _links(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _alike_rows(tokens: np.ndarray, block: np.ndarray, least: float) -> np.ndarray:
    """Which rows have this share of equal tokens; of two blocks only rows of different ones are compared."""
    first = block == block[0]
    if first.all():
        return _alike(tokens, tokens, least)
    linked = np.zeros((len(tokens), len(tokens)), bool)
    linked[np.ix_(first, ~first)] = _alike(tokens[first], tokens[~first], least)
    return linked | linked.T


def _alike(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    if len(x) * len(y) < 4096:
        return (x[:, None, :] == y[None, :, :]).sum(axis=2) >= least * TOKENS
    equal = np.zeros((len(x), len(y)), np.uint8)
    for own, other in zip(np.ascontiguousarray(x.T), np.ascontiguousarray(y.T), strict=True):
        equal += own[:, None] == other[None, :]
    return equal >= least * TOKENS


def linked_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have at least this Jaccard similarity, as a boolean matrix."""
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[element] > 1  # an element of one set is in no intersection
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)))
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    step = 4096
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, step):
        part = slice(*np.searchsorted(element, [start, start + step]))
        has = np.zeros((len(sets), min(step, int(element[-1]) + 1 - start)), np.float32)
        has[owner[part], element[part] - start] = 1
        common += has @ has.T
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def exact_links(texts: DataFrame, similarity: float, size: int = WORDS) -> DataFrame:
    """Compare all texts of each candidate group: doc_id, links (weighted by copies) and a text it is connected to.

    ``texts`` has doc_id, text, copies and component. A large group is cut into
    blocks, and each pair of blocks is compared on its own, so a task holds
    two blocks at most. Only counts leave a task, never all pairs.
    """
    blocks = texts.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rows = (texts.join(blocks, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("pair", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
            .select("pair", "doc_id", "own", "copies", "text"))

    def compare(batches):
        for table in groups.by_key(batches, "pair"):
            linked = linked_sets(text_sets(table["text"].to_pylist(), size), similarity)
            np.fill_diagonal(linked, False)
            block = table["own"].to_numpy()
            if (block != block[0]).any():  # pairs inside a block are compared where it meets itself
                linked &= block[:, None] != block[None, :]
            ids = table["doc_id"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array((linked @ table["copies"].to_numpy()).astype(np.int64)),
                 pa.array(ids[groups.roots(linked)])], ["doc_id", "links", "root"])

    return (rows.repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(compare, "doc_id long, links long, root long"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                size: int = WORDS) -> DataFrame:
    """For every document its links to documents with at least this Jaccard similarity of word n-grams.

    Returns doc_id, class_id (smallest doc_id with an equal n-gram set),
    n_links (other documents linked, equal ones included), component_id
    (smallest doc_id reachable by links) and kept (it is that document).

    One row per input row. A text of fewer than ``size`` words is one n-gram;
    null texts and texts without words link with nothing. A null doc_id is
    returned without links.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "sketches")
    sketches(docs, size).write.parquet(folder)
    sets = spark.read.parquet(folder)
    classes = reliable(sets.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies")))
    firsts = classes.select(F.col("class_id").alias("doc_id"), "set_id", "copies")
    search = reliable(sets.join(firsts, ["doc_id", "set_id"]).select("doc_id", "sketch"))
    near = groups.components(candidates(search, similarity, recall))
    texts = (docs.select(F.col("doc_id").cast("long"), "text").join(near, F.col("doc_id") == F.col("node"))
             .join(firsts, "doc_id").select("doc_id", "text", "copies", "component"))
    found = reliable(exact_links(texts, similarity, size))
    linked = found.groupBy(F.col("doc_id").alias("node")).agg(F.sum("links").alias("links")).where("links > 0")
    joined = groups.components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")).where("a != b"))
    # Most texts are like no other: only the rest take part in the join.
    known = (classes.join(linked, F.col("class_id") == F.col("node"), "left").drop("node")
             .join(joined, F.col("class_id") == F.col("node"), "left").where("copies > 1 or links > 0")
             .select("set_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "class_id").alias("component_id")))
    return sets.select("doc_id", "set_id").join(known, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without near copies: of each linked group the smallest doc_id stays, unchanged."""
    found = near_copies(docs, similarity)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(corpus.table(spark, base_dir, "documents"))
