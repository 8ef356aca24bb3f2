"""Find near copies among all embedding vectors with a graph index.

Vectors are dealt to the shards of their nearest cluster centres, with overlap.
Each shard builds a flat graph whose edges are pruned so that they lead in all
directions; the edge lists of a vector from all its shards are united. Every
vector is then searched for in its home shard: a greedy walk from the shard's
medoid (and from the vector itself) finds the range, and the search spreads
from each vector within range to its neighbours. Cosines are checked in double
precision. An audit compares a sample with brute force; if too few links are
found, the overlap is widened and the search repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus, groups
from candlewick.session import new_run_dir, reliable

COSINE = 0.95
LEAST_RECALL = 0.99

SHARD_ROWS = 1500  # wanted rows of a shard
BLOCK = 5000  # a larger shard is searched in pairs of blocks of this size
SAMPLE_ROWS = 20_000  # bound of the sample that cluster centres are fitted to
MOST_CENTRES = 4096
LEAST_OVERLAP = 0.01  # bound of the first overlap, also for a wanted cosine of 1
AUDITED = 400  # bound of the vectors that are compared by brute force

CANDIDATES, DEGREE, SPREAD = 40, 16, 1.2
_QUERIES = 128
_NUMBERS = 1 << 21  # bound of the vector components, or of the edges, that a search holds at once


def usable(vectors: DataFrame) -> DataFrame:
    """The distinct vectors that have a direction: vec_id (smallest of equal ones), copies, vector of length 1.

    Null and zero vectors and those with null or non-finite components are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        "vec_id is not null and v is not null and size(v) > 0")
    rows = rows.where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    rows = rows.where(F.exists("v", lambda x: x != 0))
    distinct = rows.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    # Scaled by the largest component first, so that no square overflows.
    top = F.array_max(F.transform("v", F.abs))
    scaled = distinct.withColumn("s", F.transform("v", lambda x: x / top))
    length = F.sqrt(F.aggregate("s", F.lit(0.0), lambda a, x: a + x * x))
    return scaled.withColumn("length", length).select(
        "vec_id", "copies", F.transform("s", lambda x: x / F.col("length")).alias("vector"), "v")


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def centres(rows: DataFrame, count: int) -> np.ndarray:
    """Cluster centres of a bounded sample (spherical k-means)."""
    shards = int(np.clip(count // SHARD_ROWS, 1, MOST_CENTRES))
    share = min(1_000_000, SAMPLE_ROWS * 1_000_000 // max(count, 1) + 1)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("vector").limit(SAMPLE_ROWS)
    x = np.array([r["vector"] for r in sample.collect()])
    shards = min(shards, len(x))
    found = x[np.random.default_rng(0).choice(len(x), shards, replace=False)]
    for _ in range(8):
        nearest = (x @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.maximum(length, 1e-12), found)
    return found


def first_overlap(middle: np.ndarray, cosine: float) -> float:
    """How far two vectors with this cosine lie apart along one direction, as a standard deviation."""
    return max(float(np.sqrt((2 - 2 * cosine) / middle.shape[1])), LEAST_OVERLAP)


def deal(rows: DataFrame, middle: np.ndarray, overlap: float) -> DataFrame:
    """vec_id, copies, vector, shard and home (the shard is the nearest) for every shard that a vector joins.

    A vector joins its nearest centre's shard and those whose border with it is
    at most ``overlap`` away. That distance, unlike a difference of cosines,
    means the same however close the centres lie, so more centres do not by
    themselves copy a vector to more shards.
    """
    sent = rows.sparkSession.sparkContext.broadcast(middle)

    def assign(batches):
        centre = sent.value
        for batch in (b.slice(start, 256) for b in batches for start in range(0, b.num_rows, 256)):
            likeness = _matrix(batch.column("vector")) @ centre.T
            nearest = likeness.argmax(axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * centre[nearest] @ centre.T, 0))
            row, shard = np.nonzero(likeness.max(axis=1, keepdims=True) - likeness <= overlap * apart)
            for start in range(0, len(row), 4096):  # a wide overlap sends each vector to many shards
                r, s = row[start:start + 4096], shard[start:start + 4096]
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(r)).columns, pa.array(s.astype(np.int32)), pa.array(s == nearest[r])],
                    [*batch.schema.names, "shard", "home"])

    dealt = rows.select("vec_id", "copies", "vector").mapInArrow(
        assign, "vec_id long, copies long, vector array<double>, shard int, home boolean")
    return dealt


def in_blocks(dealt: DataFrame) -> DataFrame:
    """The rows with a ``pair`` for each two blocks of a shard that meet, and the row's own block."""
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return (dealt.join(blocks, "shard").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("pair", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")))
            .drop("shard", "blocks", "other"))


def pruned_edges(x: np.ndarray) -> np.ndarray:
    """For each row up to ``DEGREE`` edges to near rows that are not nearer to an edge already chosen; -1 fills up."""
    n = len(x)
    edges = np.full((n, DEGREE), -1, np.int64)
    if n < 2:
        return edges
    x = x.astype(np.float32)
    far = _far_rows(n)
    for start in range(0, n, 256):
        own = np.arange(start, min(start + 256, n))
        likeness = x[own] @ x.T
        likeness[np.arange(len(own)), own] = -2
        k = min(CANDIDATES, n - 1)
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        near = np.hstack([near, np.broadcast_to(far, (len(own), len(far)))])
        distance = 1 - np.take_along_axis(likeness, near, axis=1)
        between = 1 - np.einsum("bid,bjd->bij", x[near], x[near], optimize=True)
        distance[near == own[:, None]] = np.inf
        rows = np.arange(len(own))
        for slot in range(DEGREE):
            best = distance.argmin(axis=1)
            open_ = np.isfinite(distance[rows, best])
            if not open_.any():
                break
            edges[own[open_], slot] = near[rows, best][open_]
            distance[rows, best] = np.inf
            distance[SPREAD * between[rows, best] <= distance] = np.inf
    return edges


def _far_rows(n: int) -> np.ndarray:
    """Rows that every other row may have an edge to, so that walks can leave a dense group."""
    return np.random.default_rng(1).integers(0, n, 8)


def both_ways(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges as sorted pairs, each in both directions, so that every row can be reached.

    Edges to the far rows stay one-way; those rows would get an edge to all others.
    """
    a, slot = np.nonzero(edges >= 0)
    b = edges[a, slot]
    near = ~np.isin(b, _far_rows(len(edges)))
    pairs = np.unique(np.stack([np.concatenate([a, b[near]]), np.concatenate([b, a[near]])]), axis=1)
    return pairs[0], pairs[1]


def range_search(x: np.ndarray, ends: np.ndarray, near: np.ndarray, queries: np.ndarray, least: float):
    """Yields (query, row) index arrays of pairs with at least this cosine, a batch of queries at a time.

    The edges of row k lead to ``near[ends[k]:ends[k + 1]]``. Besides a few
    bits for each query and row, the memory does not depend on how many rows
    are in range or how many edges they have.
    """
    medoid = int((x @ x.mean(axis=0)).argmax())
    for start in range(0, len(queries), _QUERIES):
        own = queries[start:start + _QUERIES]
        seen, found, ahead = (np.zeros((len(own), len(x)), bool) for _ in range(3))
        reached = np.full(len(own), -2.0)
        ahead[:, medoid] = True
        ahead[np.arange(len(own)), own] = True
        while len(pairs := np.flatnonzero(ahead)):
            seen |= ahead
            ahead[:] = False
            for part in _parts(np.full(len(pairs), x.shape[1])):
                q, node = np.divmod(pairs[part], len(x))
                cosine = np.einsum("ij,ij->i", x[own[q]], x[node])
                inside = cosine >= least
                found[q[inside], node[inside]] = True
                # The walk goes on from whatever is nearer than all before, the range from every row in it.
                nearer = cosine > reached[q]
                np.maximum.at(reached, q, cosine)
                onward = inside | (nearer & (cosine >= reached[q])) | (node == own[q])
                q, node = q[onward], node[onward]
                count = ends[node + 1] - ends[node]
                for some in _parts(count):
                    ahead[np.repeat(q[some], count[some]), near[_ranges(ends[node[some]], count[some])]] = True
            ahead &= ~seen
        found[np.arange(len(own)), own] = False
        a, b = np.nonzero(found)
        yield own[a], b


def _parts(sizes: np.ndarray) -> list[slice]:
    """Slices of consecutive items whose sizes add up to about ``_NUMBERS`` at most."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _NUMBERS)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True)]


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them, one range after another."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after connecting the rows a and b; a label is the smallest row of its group."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def edges_here(ids: np.ndarray, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The edges of each row that lead to one of ``ids``, in the form that ``range_search`` takes."""
    order = np.argsort(ids)
    near = lists.flatten().to_numpy()
    at = order[np.minimum(np.searchsorted(ids, near, sorter=order), len(ids) - 1)]
    here = ids[at] == near
    row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    return np.concatenate([[0], np.cumsum(np.bincount(row[here], minlength=len(ids)))]), at[here]


def find_links(rows: DataFrame, middle: np.ndarray, overlap: float, least: float) -> DataFrame:
    """vec_id, links (copies counted, home shard only) and root, a vector it is connected to."""
    folder = new_run_dir(rows.sparkSession, "vector-shards")
    in_blocks(reliable(deal(rows, middle, overlap))).write.parquet(folder)
    dealt = rows.sparkSession.read.parquet(folder)

    def build(batches):
        for table in groups.by_key(batches, "pair"):
            ids = table["vec_id"].to_numpy()
            a, b = both_ways(pruned_edges(_matrix(table["vector"])))
            ends = np.searchsorted(a, np.arange(len(ids) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids[b]))],
                ["vec_id", "edges"])

    def search(batches):
        for table in groups.by_key(batches, "pair"):
            ids, x, copies = table["vec_id"].to_numpy(), _matrix(table["vector"]), table["copies"].to_numpy()
            block = table["own"].to_numpy()
            across = (block != block[0]).any()  # pairs inside a block are found where it meets itself
            ends, near = edges_here(ids, table["edges"].combine_chunks())
            links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a, b in range_search(x, ends, near, np.flatnonzero(table["home"].to_numpy(zero_copy_only=False)), least):
                if across:
                    a, b = a[block[a] != block[b]], b[block[a] != block[b]]
                np.add.at(links, a, copies[b])
                label = _join_labels(label, a, b)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[label])],
                                             ["vec_id", "links", "root"])

    graph = (dealt.select("pair", "vec_id", "vector").repartition("pair").sortWithinPartitions("pair")
             .mapInArrow(build, "vec_id long, edges array<long>").groupBy("vec_id")
             .agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    return reliable(dealt.join(graph, "vec_id").repartition("pair").sortWithinPartitions("pair")
                    .mapInArrow(search, "vec_id long, links long, root long").where("links > 0 or root != vec_id"))


def recall(rows: DataFrame, found: DataFrame, count: int, least: float) -> float:
    """The share of a vector's links that were found, on average over a bounded sample, by brute force against all."""
    share = AUDITED * 1_000_000 // max(count, 1) + 1
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < share).limit(AUDITED).collect()
    ids = np.array([r["vec_id"] for r in sample])
    sent = rows.sparkSession.sparkContext.broadcast((ids, np.array([r["vector"] for r in sample])))

    def compare(batches):
        own, wanted = sent.value
        true = np.zeros(len(own), np.int64)
        for batch in batches:
            near = _matrix(batch.column("vector")) @ wanted.T >= least
            near &= batch.column("vec_id").to_numpy()[:, None] != own[None, :]
            true += (near * batch.column("copies").to_numpy()[:, None]).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(true)], ["vec_id", "links"])

    true = rows.select("vec_id", "copies", "vector").mapInArrow(compare, "vec_id long, links long").groupBy(
        "vec_id").agg(F.sum("links").alias("links")).where("links > 0").collect()
    seen = dict(found.where(F.col("vec_id").isin(ids.tolist())).groupBy("vec_id").agg(F.sum("links")).collect())
    return float(np.mean([seen.get(vec_id, 0) / links for vec_id, links in true])) if true else 1.0


def search(rows: DataFrame, count: int, cosine: float, least_recall: float) -> DataFrame:
    """The links (see ``find_links``) of vectors of one dimension, with as much overlap as the recall needs."""
    middle = centres(rows, count)
    overlap = first_overlap(middle, cosine)
    found = find_links(rows, middle, overlap, cosine)
    while overlap < 1 and recall(rows, found, count, cosine) < least_recall:
        overlap *= 2  # at 1 every vector is in every shard
        found = find_links(rows, middle, overlap, cosine)
    return found


def near_copies(vectors: DataFrame, cosine: float = COSINE, least_recall: float = LEAST_RECALL) -> DataFrame:
    """For every vector its links to vectors with at least this cosine.

    Returns vec_id, n_links (other vectors linked), component_id (smallest
    vec_id reachable by links) and kept (it is that vector). One row per input
    row. Vectors without a direction (see ``usable``) link with nothing, and
    others only with those of their own dimension.
    """
    rows = reliable(usable(vectors))
    found = vectors.sparkSession.createDataFrame([], "vec_id long, links long, root long")
    # Models give few dimensions, so this is a short list.
    for size, count in rows.groupBy(F.size("vector")).count().where("count > 1").collect():
        found = found.union(search(rows.where(F.size("vector") == size), count, cosine, least_recall))
    links = found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("links"))
    joined = groups.components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    known = (rows.join(links, F.col("vec_id") == F.col("node"), "left").drop("node")
             .join(joined, F.col("vec_id") == F.col("node"), "left").where("copies > 1 or component is not null")
             .select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    group = F.coalesce("component_id", "vec_id")
    return own.join(known, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"),
        (group == F.col("vec_id")).alias("kept"))


def vector_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_copies(corpus.table(spark, base_dir, "embeddings"))
