"""Connected components of links, and rows of one group at a time inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import reliable


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node in ``links`` (a, b).

    In each round every node moves to its smallest neighbour in a random order
    and the links move along. That leaves well under half of the nodes, even
    of long chains. Only Spark holds links and nodes. Links with a null end
    are ignored.
    """
    def ranked(column: str) -> F.Column:
        return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("id"))

    rest = reliable(links.where("a is not null and b is not null").select(ranked("a").alias("a"), ranked("b").alias("b"))
                    .distinct())
    labels = rest.select(F.col("a").alias("node")).union(rest.select("b")).distinct().withColumn("root", F.col("node"))
    rest = rest.where("a != b")
    while not rest.isEmpty():
        both = rest.union(rest.select("b", "a"))
        moves = reliable(both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")).select(
            "old", F.least("old", "new").alias("new")))
        labels = reliable(labels.join(moves, F.col("root") == F.col("old"), "left").select(
            "node", F.coalesce("new", "root").alias("root")))
        left = moves.select(F.col("old").alias("a"), F.col("new").alias("left"))
        right = moves.select(F.col("old").alias("b"), F.col("new").alias("right"))
        rest = reliable(rest.join(left, "a").join(right, "b").where(F.col("left") != F.col("right"))
                        .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct())
    smallest = labels.groupBy("root").agg(F.min("node.id").alias("component"))
    return reliable(labels.join(smallest, "root").select(F.col("node.id").alias("node"), "component"))


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key as one table; the batches must be sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if held and held[-1].column(key)[0].as_py() != values[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it is connected to."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lowest = np.where(linked, label, len(label)).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest
