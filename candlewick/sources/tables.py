"""Reading and writing the stored tables.

Landed tables are read under their fixed schema from ``<base>/<name>.parquet``.

Tables that jobs write are kept as *generations*: a replace writes a new
generation folder next to the old ones and readers take the newest committed
one, so a full refresh never deletes files and a crash half-way through a
write leaves the previous generation current. Appends add files to the
current generation. The outbox is a table of segments (see ``segments``) whose
current view keeps the last delivery of each (report, as_of_ms).
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas
from candlewick.sources import segments
from candlewick.sources.segments import conform, file_system, rebalanced

LANDED_SCHEMAS = {
    "candles": schemas.STORED_CANDLES,
    "kline_payloads": schemas.KLINE_PAYLOADS,
    "exchange_info": schemas.EXCHANGE_INFO,
    "futures_snapshots": schemas.FUTURES_SNAPSHOTS,
    "outbox_log": schemas.OUTBOX_WRITES,
}

GENERATION_PREFIX = "generation="


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table; known tables get their fixed schema."""
    reader = spark.read
    if name in LANDED_SCHEMAS:
        reader = reader.schema(LANDED_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def landing(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a landed table from, and the name of its file if it is a single one.

    A table is a folder of part files, whatever their names, or one file. A
    stream reads folders, so for a single file it watches the folder around it.
    """
    path = table_path(base_dir, name)
    fs, hpath = file_system(spark, path)
    return (path, None) if fs.getFileStatus(hpath).isDirectory() else (base_dir, f"{name}.parquet")


def read_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "candles")


def read_kline_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "kline_payloads")


def read_exchange_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "exchange_info")


def read_futures_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "futures_snapshots")


def read_outbox_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "outbox_log")


# ---------------------------------------------------------------- generations

def _committed_generations(spark: SparkSession, root: str) -> list[str]:
    fs, hroot = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(GENERATION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(name)
    return sorted(found)


def current_generation(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed generation of a stored table, if any."""
    gens = _committed_generations(spark, root)
    return os.path.join(root, gens[-1]) if gens else None


def _new_generation(spark: SparkSession, root: str) -> str:
    """A name that sorts after all generations so far, even where the clock went back."""
    newest = [int(g.removeprefix(GENERATION_PREFIX).split("-")[0]) for g in _committed_generations(spark, root)[-1:]]
    number = max([time.time_ns(), *[n + 1 for n in newest]])
    return os.path.join(root, f"{GENERATION_PREFIX}{number:020d}-{uuid.uuid4().hex[:8]}")


def replace_table(df: DataFrame, root: str, schema: T.StructType,
                  partition_by: list[str] | None = None) -> str:
    """Full refresh: write ``df`` under ``schema`` as a new generation of ``root``.

    Readers switch to it once it is committed; older generations are left in
    place for the operator to expire. An empty ``df`` still gives a readable
    generation with the fixed schema.
    """
    target = _new_generation(df.sparkSession, root)
    writer = rebalanced(conform(df, schema), partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def append_table(df: DataFrame, root: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> str:
    """Append ``df`` to the current generation of ``root`` (made if absent)."""
    spark = df.sparkSession
    target = current_generation(spark, root)
    if target is None:
        return replace_table(df, root, schema, partition_by)
    writer = rebalanced(conform(df, schema), partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current generation of a stored table, or no rows under ``schema``."""
    target = current_generation(spark, root)
    if target is None:
        return schemas.empty_frame(spark, schema)
    df = spark.read.schema(schema).parquet(target)
    return df.select([f.name for f in schema.fields])


# ----------------------------------------------------------- candle storage

def with_close_date(candles: DataFrame) -> DataFrame:
    """Add the ``close_date`` partition column (UTC date of the close time)."""
    return candles.withColumn(
        "close_date", F.date_from_unix_date(F.floor(F.col("close_time_ms") / 86_400_000).cast("int")))


STORED_CANDLE_TABLE = T.StructType(schemas.CANDLE_FIELDS + [
    T.StructField("close_date", T.DateType())])


def replace_candles(candles: DataFrame, root: str) -> str:
    """Replace the stored candle table, partitioned by close date."""
    return replace_table(with_close_date(candles), root, STORED_CANDLE_TABLE, ["close_date"])


def append_candles(candles: DataFrame, root: str) -> str:
    """Append candles to the stored table without touching existing files."""
    return append_table(with_close_date(candles), root, STORED_CANDLE_TABLE, ["close_date"])


def read_stored_candles(spark: SparkSession, root: str) -> DataFrame:
    """Stored candles with their ``close_date`` partition column."""
    return read_table(spark, root, STORED_CANDLE_TABLE)


# ------------------------------------------------------------- text lists

def write_lines(df: DataFrame, column: str, root: str) -> str:
    """Write one text line per row as a new generation of ``root``."""
    target = _new_generation(df.sparkSession, root)
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(target)
    return target


def read_lines(spark: SparkSession, root: str, column: str) -> DataFrame:
    target = current_generation(spark, root)
    if target is None:
        return schemas.empty_frame(spark, T.StructType([T.StructField(column, T.StringType())]))
    return spark.read.text(target).select(F.col("value").alias(column))


# ----------------------------------------------------------------- outbox

OUTBOX_LOG = T.StructType(schemas.OUTBOX.fields + [
    T.StructField("delivery_seq", T.LongType())])


def deliver(messages: DataFrame, root: str) -> None:
    """Append messages ``(report, as_of_ms, markdown, text)`` to the outbox.

    Every delivery carries a number that grows with each call, so a retried
    report time supersedes its earlier message in ``read_outbox``.
    """
    number = segments.next_number(messages.sparkSession, root)
    segments.append(messages.withColumn("delivery_seq", F.lit(number)), root, OUTBOX_LOG, "report", number)


def _last_deliveries(log: DataFrame) -> DataFrame:
    values = ["markdown", "text", "delivery_seq"]
    return log.groupBy("report", "as_of_ms").agg(F.max_by(F.struct(*values), "delivery_seq").alias("_m")).select(
        "report", "as_of_ms", *[F.col(f"_m.{c}").alias(c) for c in values])


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Current outbox: the last delivered message per (report, as_of_ms)."""
    return _last_deliveries(segments.read(spark, root, OUTBOX_LOG)).select(*schemas.OUTBOX.fieldNames())


def compact_deliveries(spark: SparkSession, root: str) -> None:
    """Drop the messages that later ones have replaced. Messages delivered meanwhile stay."""
    segments.rewrite(spark, root, OUTBOX_LOG, "report", merge=_last_deliveries)


def outbox_messages(log: DataFrame, root: str) -> DataFrame:
    """The last message of each report and report time: of those compacted under ``root`` and all that ``log`` still holds.

    A message counts whenever it lands, also behind later ones, so compacting
    early never changes what a later compaction gives.
    """
    every = read_table(log.sparkSession, root, schemas.OUTBOX_WRITES).unionByName(log)
    last = every.groupBy("report", "as_of_ms").agg(F.max("message_id").alias("last")).select("last")
    return every.join(last, F.col("message_id") == F.col("last"), "left_semi").dropDuplicates(["message_id"])


def compact_outbox(log: DataFrame, root: str) -> str:
    """Store the outbox's current messages as a new generation of ``root``.

    Readers switch to it once it is complete, so an interrupted run changes
    nothing. Files of the log that were there before it began may then be expired.
    """
    return replace_table(outbox_messages(log, root), root, schemas.OUTBOX_WRITES)
