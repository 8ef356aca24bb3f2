"""The tables that the tick stream keeps, and their upkeep.

Candles are stored as they come: landed rows, once a rewrite has taken them
in, and tick rows, which keep the ``response_id`` and position they came from.
Of tick rows with the same (name, open_time_ms) the one from the smallest
response counts, so a candle that lands again never counts twice.

Two summaries spare the recurring reports most of the history: one row per
symbol and day, and volume and close per symbol and hour. New candles are
merged into the newest part of a summary when it is next read, so its size
follows the symbols and days, and not the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas
from candlewick.operators import candles as ops
from candlewick.plans import backtest, retention
from candlewick.session import reliable
from candlewick.sources import segments, tables


def _longs(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.LongType()) for name in names]


# seq is the number of the write that added the row; landed rows have only an id.
CANDLE_LOG = T.StructType([*_longs("id", "response_id"), T.StructField("pos", T.IntegerType()), *_longs("seq"),
                           *schemas.CANDLE_FIELDS, T.StructField("close_date", T.DateType())])
REJECT_LOG = T.StructType([*schemas.REJECTS.fields, T.StructField("day", T.DateType())])
# One row per evaluation of a report at a time: upto is the newest candle write that it took into account.
RUNS = T.StructType(_longs("as_of_ms", "version", "upto"))
HOURS_DUE = T.StructType(_longs("as_of_ms"))
DAILY = T.StructType([T.StructField("name", T.StringType()), *_longs("close_day", "newest_open", "newest_close", "oldest_open")])
HOURLY = T.StructType([T.StructField("name", T.StringType()), *_longs("h"), T.StructField("volume", T.DoubleType()),
                       T.StructField("close", T.DoubleType()), *_longs("close_time_ms", "version")])

# What the candle table's rewrites note besides its own segments.
LANDED, ARCHIVED, CUTOFF = "landed", "archived/", "cutoff"
# Summaries are merged with every batch, so what one merge rewrites is kept small.
SUMMARY_BYTES = 64 << 20
# What a summary notes: the newest candle write that it holds.
UPTO = "upto"


# ----------------------------------------------------------------- candles

def candle_log(spark: SparkSession, root: str, after: int | None = None) -> DataFrame:
    """Every candle row written, or those written after a number."""
    rows = segments.read(spark, f"{root}/candles", CANDLE_LOG, after)
    return rows if after is None else rows.where(F.col("seq") > F.lit(after))


def tick_view(log: DataFrame) -> DataFrame:
    """One tick row per (name, open_time_ms): the one from the smallest response."""
    values = [*schemas.CANDLE_COLUMNS[2:], "seq", "close_date"]
    first = F.min(F.struct("response_id", "pos", *values)).alias("_f")
    return (log.where(F.col("response_id").isNotNull()).groupBy("name", "open_time_ms").agg(first)
            .select("name", "open_time_ms", *[F.col(f"_f.{c}").alias(c) for c in ("response_id", "pos", *values)]))


def landed_candles(spark: SparkSession, root: str, base_candles: DataFrame) -> DataFrame:
    """The landed candles: in their own table, or in the stored one since a rewrite took them in."""
    if LANDED in segments.segments(spark, f"{root}/candles").replaced:
        rows = candle_log(spark, root).where(F.col("response_id").isNull())
        return rows.select(*schemas.STORED_CANDLE_COLUMNS)
    return base_candles.select(*schemas.STORED_CANDLE_COLUMNS)


def store_view(landed: DataFrame, ticks: DataFrame) -> DataFrame:
    """Landed and tick candles, as candle rows with an ``id``, which tick rows do not have."""
    return landed.unionByName(ticks.select(F.lit(None).cast("long").alias("id"), *schemas.CANDLE_COLUMNS))


def append_ticks(rows: DataFrame, root: str) -> None:
    spark = rows.sparkSession
    number = segments.next_number(spark, f"{root}/candles")
    rows = tables.with_close_date(rows.withColumns({"id": F.lit(None), "seq": F.lit(number)}))
    segments.append(rows, f"{root}/candles", CANDLE_LOG, "close_date", number)


def _as_log(landed: DataFrame) -> DataFrame:
    absent = {c: F.lit(None) for c in ("response_id", "pos", "seq")}
    return tables.with_close_date(landed.select(*schemas.STORED_CANDLE_COLUMNS)).withColumns(absent)


def compact_candles(spark: SparkSession, root: str, base_candles: DataFrame) -> None:
    """Put small writes together, day by day; the first time also take in the landed candles."""
    landed = None if LANDED in segments.segments(spark, f"{root}/candles").replaced else _as_log(base_candles)
    segments.rewrite(spark, f"{root}/candles", CANDLE_LOG, "close_date", added=landed, absorbed=[LANDED])


def archive_candles(spark: SparkSession, root: str, base_candles: DataFrame) -> None:
    """Move the candles that no later report reads to an archive table.

    The archive's new segment counts once the rewritten candle table names it,
    so candles change tables in one step, and those written meanwhile stay.
    """
    found = segments.segments(spark, f"{root}/candles")
    rows = segments.read_segments(spark, f"{root}/candles", CANDLE_LOG, found.live)
    landed = None if LANDED in found.replaced else _as_log(base_candles)
    every = rows if landed is None else rows.unionByName(segments.conform(landed, CANDLE_LOG))
    needed = retention.Retention.of(every)
    if needed is None:
        return
    name = segments.append(needed.marked(every).where("not kept"), f"{root}/archive", CANDLE_LOG, "close_date")
    segments.rewrite(spark, f"{root}/candles", CANDLE_LOG, "close_date", merge=lambda r: needed.marked(r).where("kept"), added=landed,
                     absorbed=[LANDED, f"{ARCHIVED}{name}", f"{CUTOFF}:{needed.cutoff}"], names=found.live)


def archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived candles, as they were stored."""
    noted = segments.segments(spark, f"{root}/candles").replaced
    names = [n.removeprefix(ARCHIVED) for n in noted if n.startswith(ARCHIVED)]
    return segments.read_segments(spark, f"{root}/archive", CANDLE_LOG, names)


def first_open_report(spark: SparkSession, root: str) -> int:
    """The earliest report time whose candles are all in the store; earlier reports are final."""
    cutoff = segments.note(segments.segments(spark, f"{root}/candles"), CUTOFF)
    return 0 if cutoff is None else cutoff + backtest.DAY_MS


# ----------------------------------------------------------------- rejects

def append_rejects(rejects: DataFrame, root: str) -> None:
    """Store rejected elements, with their ``day``, that are not stored yet."""
    days = [r[0] for r in rejects.select("day").distinct().collect()]
    if days:
        known = reject_view(rejects.sparkSession, root).where(F.col("day").isin(days)).select("response_id", "pos")
        new = rejects.dropDuplicates(["response_id", "pos"]).join(known, ["response_id", "pos"], "left_anti")
        segments.append(new, f"{root}/rejects", REJECT_LOG, "day")


def reject_view(spark: SparkSession, root: str) -> DataFrame:
    return segments.read(spark, f"{root}/rejects", REJECT_LOG)


# ------------------------------------------------------------------ results

def versioned(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, *_longs("version")])


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return segments.read(spark, f"{root}-runs", RUNS)


def record_results(rows: DataFrame | None, times: DataFrame, root: str, schema: T.StructType, upto: int) -> None:
    """Store the rows of a report at all of ``times``; they replace earlier ones for these times.

    The times are noted last, with one NULL that keeps ``upto`` where there are
    none. Until then the earlier rows count, and so they do if the job is
    interrupted.
    """
    spark = times.sparkSession
    number = segments.next_number(spark, f"{root}-runs")
    if rows is not None:
        segments.append(rows.withColumn("version", F.lit(number)), root, versioned(schema))
    noted = times.select("as_of_ms").unionByName(spark.range(1).select(F.lit(None).cast("long").alias("as_of_ms")))
    segments.append(noted.withColumns({"version": F.lit(number), "upto": F.lit(upto)}), f"{root}-runs", RUNS, number=number)


def newest_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("as_of_ms").agg(F.max("version").alias("version"), F.max("upto").alias("upto"))


def latest_results(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of each report time's newest version, which may have none."""
    return rows.join(newest_runs(runs), ["as_of_ms", "version"], "left_semi").select(rows.columns)


def read_results(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    rows = segments.read(spark, root, versioned(schema))
    return latest_results(rows, read_runs(spark, root)).select(schema.fieldNames())


def compact_results(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Drop replaced rows. Those of a run that is still going on are newer than the noted ones and stay."""
    runs = read_runs(spark, root)
    noted = newest_runs(runs).select("as_of_ms", F.col("version").alias("newest"))

    def current(rows: DataFrame) -> DataFrame:
        return rows.join(noted, "as_of_ms", "left").where("newest is null or version >= newest").drop("newest")

    segments.rewrite(spark, root, versioned(schema), merge=current)
    segments.rewrite(spark, f"{root}-runs", RUNS, merge=newest_runs)


# ---------------------------------------------------------------- summaries

def merge_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name", "close_day").agg(
        F.max("newest_open").alias("newest_open"), F.max("newest_close").alias("newest_close"),
        F.min("oldest_open").alias("oldest_open"))


def merge_hours(rows: DataFrame) -> DataFrame:
    values = ["volume", "close", "close_time_ms", "version"]
    return rows.groupBy("name", "h").agg(F.max_by(F.struct(*values), "version").alias("_v")).select(
        "name", "h", *[F.col(f"_v.{c}").alias(c) for c in values])


def _summary(spark: SparkSession, folder: str, upto: int, schema: T.StructType, merge, rows_since) -> DataFrame:
    """A summary, brought up to date with the candle writes up to a number.

    ``rows_since`` gives the summary's rows for the candles written after a
    number, or for the whole store where there is no summary yet.
    """
    done = segments.note(segments.segments(spark, folder), UPTO)
    if done is None or done < upto:
        segments.rewrite(spark, folder, schema, merge=merge, added=rows_since(done), absorbed=[f"{UPTO}:{upto}"],
                         small_bytes=SUMMARY_BYTES)
    return merge(segments.read(spark, folder, schema))


def newest_write(spark: SparkSession, root: str) -> int:
    """The number of the last candle write. Candles read afterwards hold at least all up to it."""
    return segments.newest(spark, f"{root}/candles")


def daily_view(spark: SparkSession, root: str, candles: DataFrame, upto: int) -> DataFrame:
    """Newest open and close and oldest open per name and UTC close day of the whole store ``candles``."""
    return _summary(spark, f"{root}/daily", upto, DAILY, merge_days, lambda done: backtest.daily_newest(
        candles if done is None else candle_log(spark, root, done)))


def hourly_view(spark: SparkSession, root: str, candles: DataFrame, upto: int, daily: DataFrame) -> DataFrame:
    """Volume and newest close per name and UTC hour of close; hours with new candles are summed up again."""
    number = segments.next_number(spark, f"{root}/hourly")

    def sums(done: int | None) -> DataFrame:
        if done is None:
            return backtest.hourly_sums(candles).withColumn("version", F.lit(number))
        cells = reliable(candle_log(spark, root, done).select(
            "name", F.floor(F.col("close_time_ms") / backtest.HOUR_MS).alias("h")).distinct())
        hours = [r[0] for r in cells.select("h").distinct().collect()]
        floor = backtest.open_floor(daily, min(hours, default=0) * backtest.HOUR_MS)
        rows = candles.where(ops.in_periods("close_time_ms", hours, backtest.HOUR_MS) & (F.col("open_time_ms") >= F.lit(floor)))
        return cells.join(backtest.hourly_sums(rows), ["name", "h"], "left").withColumn("version", F.lit(number))

    return _summary(spark, f"{root}/hourly", upto, HOURLY, merge_hours, sums).where(F.col("close_time_ms").isNotNull())
