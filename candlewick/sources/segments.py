"""Stored tables that a stream extends all the time, kept in few files by rewrites.

Every write adds a *segment*, a folder of its own under the table's folder. A
rewrite puts the rows of many small segments into a new one, next to a list of
the segments it replaces. Readers and a running stream switch to it in one
step, once its data are complete; before that, and after an interruption, the
old segments count. Segments written meanwhile are in no list and stay. One
rewrite of a table may run at a time, next to any number of appends.

Nothing is deleted. ``expired`` names the folders that no reader needs any more.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas

PREFIX = "segment="
REWRITTEN = "-rewritten"
# Starts with an underscore, so that Parquet readers skip it.
REPLACED_LIST = "_replaces"
# Segments from this size on are left alone by rewrites.
SMALL_BYTES = 1 << 30


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint lets AQE size the write tasks and split a partition
    that holds far more rows than the others, so each output folder gets a
    few right-sized files instead of one file per task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


@dataclass
class Segments:
    """The segments of a table: those that count, oldest first, and the names that rewrites have replaced."""

    live: list[str] = field(default_factory=list)
    replaced: set[str] = field(default_factory=set)
    every: list[str] = field(default_factory=list)


def _number(name: str) -> int:
    return int(name.removeprefix(PREFIX).split("-")[0])


def segments(spark: SparkSession, root: str) -> Segments:
    fs, folder = file_system(spark, root)
    if not fs.exists(folder):
        return Segments()
    names = sorted(n for n in (s.getPath().getName() for s in fs.listStatus(folder)) if n.startswith(PREFIX))

    def complete(name: str) -> bool:
        return fs.exists(file_system(spark, f"{root}/{name}/_SUCCESS")[1])

    # Each list takes in the one before it, so the newest complete one is enough.
    rewritten = next((n for n in reversed(names) if n.endswith(REWRITTEN) and complete(n)), None)
    replaced: set[str] = set()
    if rewritten:
        stream = fs.open(file_system(spark, f"{root}/{rewritten}/{REPLACED_LIST}")[1])
        replaced = set(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")) - {""}
        stream.close()
    return Segments([n for n in names if n not in replaced and complete(n)], replaced, names)


def note(found: Segments, kind: str) -> int | None:
    """The number that the last rewrite noted under a kind."""
    return next((int(n.split(":")[1]) for n in found.replaced if n.startswith(f"{kind}:")), None)


def newest(spark: SparkSession, root: str) -> int:
    """The number of the newest segment that counts; 0 where there is none."""
    return max([_number(n) for n in segments(spark, root).live], default=0)


def next_number(spark: SparkSession, root: str) -> int:
    """A number above those of all segments so far, even where the clock went back."""
    return max([time.time_ns(), *[_number(n) + 1 for n in segments(spark, root).every[-1:]]])


def _write(df: DataFrame, target: str, schema: T.StructType, by: str | None) -> None:
    writer = rebalanced(conform(df, schema), [by] if by else None).write.mode("append")
    (writer.partitionBy(by) if by else writer).parquet(target)


def append(df: DataFrame, root: str, schema: T.StructType, by: str | None = None, number: int | None = None) -> str:
    """Add rows as a segment, in one folder per value of ``by``; returns its name.

    ``number`` comes from :func:`next_number`.
    """
    number = next_number(df.sparkSession, root) if number is None else number
    name = f"{PREFIX}{number:020d}-{uuid.uuid4().hex[:8]}"
    _write(df, os.path.join(root, name), schema, by)
    return name


def read_segments(spark: SparkSession, root: str, schema: T.StructType, names: list[str]) -> DataFrame:
    """The rows of some segments."""
    if not names:
        return schemas.empty_frame(spark, schema)
    rows = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{n}" for n in names])
    return rows.select(schema.fieldNames())


def read(spark: SparkSession, root: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """All rows, or those of segments numbered above ``after``; none where the table does not exist."""
    live = segments(spark, root).live
    return read_segments(spark, root, schema, [n for n in live if after is None or _number(n) > after])


def rewrite(spark: SparkSession, root: str, schema: T.StructType, by: str | None = None,
            merge: Callable[[DataFrame], DataFrame] | None = None, added: DataFrame | None = None,
            absorbed: Iterable[str] = (), small_bytes: int = SMALL_BYTES, names: list[str] | None = None) -> None:
    """Put the rows of all small segments, or of those in ``names``, and of ``added`` into one new segment.

    ``merge`` may reduce these rows, for instance to the newest version of
    each; it must give the same when its result is merged again with others.
    ``absorbed`` names sources outside the table whose rows are in ``added``;
    they show up in ``Segments.replaced`` from then on. A name of the form
    ``kind:value`` takes the place of an earlier one of its kind.
    """
    found = segments(spark, root)
    fs, _ = file_system(spark, root)
    small = names if names is not None else [
        n for n in found.live if fs.getContentSummary(file_system(spark, f"{root}/{n}")[1]).getLength() < small_bytes]
    if len(small) < 2 and added is None and names is None:
        return
    rows = read_segments(spark, root, schema, small)
    if added is not None:
        rows = rows.unionByName(conform(added, schema)) if small else conform(added, schema)
    target = f"{root}/{PREFIX}{next_number(spark, root):020d}-{uuid.uuid4().hex[:8]}{REWRITTEN}"
    # Names of folders that have been expired meanwhile are forgotten.
    kinds = {name.split(":")[0] for name in absorbed if ":" in name}
    kept = {n for n in found.replaced if n in found.every or not (n.startswith(PREFIX) or n.split(":")[0] in kinds)}
    stream = fs.create(file_system(spark, f"{target}/{REPLACED_LIST}")[1])
    stream.write("\n".join(sorted(kept | set(small) | set(absorbed))).encode("utf-8"))
    stream.close()
    _write(merge(rows) if merge else rows, target, schema, by)


def expired(spark: SparkSession, root: str) -> list[str]:
    """Folders of replaced segments. They may be deleted once queries begun before the rewrite have ended."""
    found = segments(spark, root)
    return [f"{root}/{n}" for n in found.every if n in found.replaced]
