"""Tick ingest with spike alerts and the hourly leaderboard, as one stream.

Landed kline responses arrive as files in a landing folder. Each
micro-batch:

1. decodes the tick responses (``candle_limit`` 1), quarantines elements
   that cannot be stored and appends the just-closed candles whose
   (name, open_time_ms) is not stored yet;
2. evaluates the spike report at the report times that the new candles can
   change and delivers one message per report time, title and header only
   when nothing alerts;
3. evaluates the trailing-day leaderboard at every HH:59:59 that the new
   candles reach or that became due, and delivers it.

Every stored candle carries the number of the write that added it, and every
evaluation notes the newest one it took into account. So each report finds for
itself what is new to it: a micro-batch replayed after a failure evaluates what
the failed one left open, and a response that lands twice evaluates nothing. No
watermark is used: a late candle is stored however old.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick import schemas
from candlewick.functions.text import fence
from candlewick.operators import candles as ops
from candlewick.operators import klines
from candlewick.plans import affected, backtest, gaps, ingest, render, times
from candlewick.session import reliable
from candlewick.sources import segments, tables
from candlewick.streaming import landing, store

ALERTS = T.StructType([
    T.StructField("as_of_ms", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("open_time_ms", T.LongType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("avg_vol", T.DoubleType()),
])
BOARD = T.StructType([
    T.StructField("as_of_ms", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sum_volume", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
])


@dataclass
class TickJob:
    """Where one tick stream keeps its state.

    ``base_candles`` is the landed candle table; everything the stream writes
    lives under ``root``.
    """

    base_candles: DataFrame
    root: str
    venue: str = render.CANDLE_VENUE
    alerts: bool = True
    leaderboard: bool = True

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    def ticks(self, spark: SparkSession) -> DataFrame:
        return store.tick_view(store.candle_log(spark, self.root))

    def landed(self, spark: SparkSession) -> DataFrame:
        return store.landed_candles(spark, self.root, self.base_candles)

    def store(self, spark: SparkSession) -> DataFrame:
        return store.store_view(self.landed(spark), self.ticks(spark))

    def daily(self, spark: SparkSession) -> DataFrame:
        upto = store.newest_write(spark, self.root)
        return store.daily_view(spark, self.root, self.store(spark), upto)

    # ------------------------------------------------------------- ingest

    def ingest(self, batch: DataFrame) -> None:
        """Store the new candles and rejects of a batch of tick responses."""
        typed = ingest.tick_candles(batch).persist()
        try:
            day = F.date_from_unix_date(F.floor(F.col("fetched_ms") / backtest.DAY_MS).cast("int")).alias("day")
            store.append_rejects(klines.rejects(typed, day), self.root)
            self.append(klines.valid_candles(typed))
        finally:
            typed.unpersist()

    def append(self, candles: DataFrame) -> None:
        """Store candles (with response_id and pos) whose name and open time are not stored yet.

        Of the same candle in several responses the smallest response counts,
        also where it arrives after the others.
        """
        spark, values = candles.sparkSession, ["response_id", "pos", *schemas.CANDLE_COLUMNS[2:]]
        best = candles.groupBy("name", "open_time_ms").agg(F.min(F.struct(*values)).alias("_b")).select(
            "name", "open_time_ms", *[F.col(f"_b.{c}").alias(c) for c in values])
        span = best.agg(F.min("open_time_ms").alias("lo"), F.max("open_time_ms").alias("hi")).first()
        if span["lo"] is None:
            return
        # Only stored rows in the batch's open-time span can share a key;
        # the bare range reaches the Parquet scan of both tables.
        in_span = (F.col("open_time_ms") >= F.lit(int(span["lo"]))) & (F.col("open_time_ms") <= F.lit(int(span["hi"])))
        landed = self.landed(spark).unionByName(
            store.archive(spark, self.root).select(*schemas.STORED_CANDLE_COLUMNS)).where(in_span).select("name", "open_time_ms")
        stored = store.candle_log(spark, self.root).where(in_span & F.col("response_id").isNotNull()).groupBy(
            "name", "open_time_ms").agg(F.min("response_id").alias("_stored"))
        fresh = reliable(best.join(landed, ["name", "open_time_ms"], "left_anti")
                         .join(stored, ["name", "open_time_ms"], "left")
                         .where(F.col("_stored").isNull() | (F.col("response_id") < F.col("_stored"))).drop("_stored"))
        if not fresh.isEmpty():
            store.append_ticks(fresh, self.root)

    def changes(self, spark: SparkSession, results: str) -> tuple[DataFrame, int, int] | None:
        """The tick candles that a report has not taken into account yet, the newest one's number and the oldest close."""
        done = store.read_runs(spark, results).agg(F.max("upto")).first()[0] or 0
        if store.newest_write(spark, self.root) <= done:
            return None
        rows = reliable(store.candle_log(spark, self.root, done).select("seq", *schemas.CANDLE_COLUMNS))
        newest, oldest = rows.agg(F.max("seq"), F.min("close_time_ms")).first()
        return None if newest is None else (rows, newest, oldest)

    # ------------------------------------------------------------- reports

    def _deliver(self, report: str, texts: DataFrame) -> None:
        tables.deliver(texts.select(F.lit(report).alias("report"), "as_of_ms", F.lit(True).alias("markdown"),
                                    fence(F.col("text"), True).alias("text")), self.outbox)

    def deliver_spikes(self, spark: SparkSession, daily: DataFrame) -> None:
        """Evaluate the spike report at all times that new candles can change."""
        results = f"{self.root}/alerts"
        found = self.changes(spark, results)
        if found is None:
            return
        changed, upto, oldest = found
        candles = self.store(spark)
        report_times = changed.select(times.spike_time_of(F.col("close_time_ms")).alias("as_of_ms"))
        evaluated = store.read_runs(spark, results).where(F.col("as_of_ms") > F.lit(oldest)).select("as_of_ms")
        if not evaluated.isEmpty():  # only late candles have reports after them
            spans = affected.window_spans(changed, ops.SPIKE_LOOKBACK_S).unionByName(
                affected.latest_spans(changed, candles, daily))
            report_times = report_times.unionByName(affected.times_in(evaluated, reliable(spans)))
        report_times = reliable(report_times.distinct().where(F.col("as_of_ms") >= F.lit(store.first_open_report(spark, self.root))))
        alerts = reliable(backtest.spikes_at(candles, report_times, daily=daily))
        lines = render.with_spike_line(alerts).select("as_of_ms", "name", "open_time_ms", "line")
        self._deliver("volume_spikes", render.assemble(lines, report_times, ["as_of_ms"], ["name", "open_time_ms"],
                                                       render.spike_title(self.venue) + render.SPIKE_HEADER))
        store.record_results(alerts, report_times, results, ALERTS, upto)

    def hours_due(self, changed: DataFrame, daily: DataFrame) -> DataFrame:
        """HH:59:59 times of all hours that ever held a tick close, once the store reaches them.

        Hours are noted when their first tick arrives, so one that was not
        complete at the time is still known when a later batch, after any
        outage, makes it due.
        """
        spark, notes = changed.sparkSession, f"{self.root}/board-hours"
        end = (F.floor(F.col("close_time_ms") / times.HOUR_MS) + 1) * times.HOUR_MS - times.LEADERBOARD_OFFSET_MS
        known = segments.read(spark, notes, store.HOURS_DUE)
        new = reliable(changed.select(end.cast("long").alias("as_of_ms")).distinct().join(known, "as_of_ms", "left_anti"))
        if not new.isEmpty():
            segments.append(new, notes, store.HOURS_DUE)
        newest = daily.agg(F.max("newest_close")).first()[0]
        return segments.read(spark, notes, store.HOURS_DUE).distinct().where(F.col("as_of_ms") <= F.lit(int(newest)))

    def deliver_leaderboard(self, spark: SparkSession, daily: DataFrame) -> None:
        """Rank the symbols at every hour that has become due or whose day holds new candles."""
        results = f"{self.root}/board"
        found = self.changes(spark, results)
        if found is None:
            return
        changed, upto, _ = found
        due = reliable(self.hours_due(changed, daily))
        done = store.read_runs(spark, results).select("as_of_ms")
        within = affected.times_in(due, affected.window_spans(changed, ops.LEADERBOARD_LOOKBACK_S))
        targets = reliable(within.unionByName(due.join(done, "as_of_ms", "left_anti")).distinct().where(
            F.col("as_of_ms") >= F.lit(store.first_open_report(spark, self.root))))
        if targets.isEmpty():
            store.record_results(None, targets, results, BOARD, upto)
            return
        first = targets.agg(F.min("as_of_ms")).first()[0]
        floor = backtest.open_floor(daily, ops.window_start_ms(int(first), ops.LEADERBOARD_LOOKBACK_S))
        written = store.newest_write(spark, self.root)
        candles = self.store(spark)
        hourly = store.hourly_view(spark, self.root, candles, written, daily)
        window_rows = candles.where(F.col("open_time_ms") >= F.lit(floor))
        board = reliable(backtest.leaderboard_at(window_rows, targets, hourly=hourly))
        lines = render.with_top_volume_line(board).select("as_of_ms", "rank", "line")
        self._deliver("top_volume_24h", render.assemble(lines, targets, ["as_of_ms"], ["rank"],
                                                        render.top_volume_title(self.venue) + render.TOP_VOLUME_HEADER))
        store.record_results(board, targets, results, BOARD, upto)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: ingest, then evaluate what the new rows can change."""
        spark = batch.sparkSession
        self.ingest(batch.where(F.col("candle_limit") == F.lit(klines.TICK_LIMIT)))
        if not (self.alerts or self.leaderboard):
            return
        daily = reliable(self.daily(spark))
        if self.alerts:
            self.deliver_spikes(spark, daily)
        if self.leaderboard:
            self.deliver_leaderboard(spark, daily)

    # -------------------------------------------------------------- views

    def alert_view(self, spark: SparkSession) -> DataFrame:
        return store.read_results(spark, f"{self.root}/alerts", ALERTS)

    def board_view(self, spark: SparkSession) -> DataFrame:
        return store.read_results(spark, f"{self.root}/board", BOARD)

    # -------------------------------------------------------------- upkeep

    def compact(self, spark: SparkSession) -> None:
        """Rewrite the many small files of all stored tables into few, while the stream runs or stands still.

        Readers and the stream switch to the new files in one step. No candle
        or reject is added, lost or changed; of reports and messages only
        replaced versions go. The first time the landed candles are taken into
        the stored table, and their own table is not read any more.
        """
        store.compact_candles(spark, self.root, self.base_candles)
        segments.rewrite(spark, f"{self.root}/rejects", store.REJECT_LOG, "day")
        store.compact_results(spark, f"{self.root}/alerts", ALERTS)
        store.compact_results(spark, f"{self.root}/board", BOARD)
        segments.rewrite(spark, f"{self.root}/board-hours", store.HOURS_DUE, merge=DataFrame.distinct)
        tables.compact_deliveries(spark, self.outbox)

    def repair(self, landed: DataFrame) -> DataFrame:
        """Fill gaps of the store from landed candles (with response_id and pos); returns the gaps as they were.

        Reports that the added candles can change are evaluated with the next
        batch. A second run finds nothing to add.
        """
        stored = self.store(landed.sparkSession)
        found = reliable(gaps.candle_gaps(stored, landed))
        self.append(gaps.fillers(stored, landed))
        return found

    def retire(self, spark: SparkSession) -> None:
        """Move candles that no report of the last day or later reads to the archive.

        Earlier reports are final from then on: a candle that lands later is
        stored, but changes only reports whose candles are all still there.
        """
        store.archive_candles(spark, self.root, self.base_candles)

    def stored_files(self, spark: SparkSession) -> DataFrame:
        """``table_name, day, n_rows, n_files`` of the stored candles (by close) and rejects (by response)."""
        def files(rows: DataFrame, day: str) -> DataFrame:
            parts = rows.select(F.col(day).alias("file_day"), F.input_file_name().alias("file"))
            return parts.groupBy("file_day").agg(F.count_distinct("file").alias("n_files"))

        def counted(name: str, rows: DataFrame, written: DataFrame) -> DataFrame:
            days = rows.groupBy("day").agg(F.count("*").alias("n_rows"))
            return days.join(written, F.col("day").eqNullSafe(F.col("file_day"))).select(
                F.lit(name).alias("table_name"), "day", "n_rows", "n_files")

        candles = tables.with_close_date(self.store(spark)).withColumnRenamed("close_date", "day")
        rejects = store.reject_view(spark, self.root)
        return counted("candles", candles, files(store.candle_log(spark, self.root), "close_date")).unionByName(
            counted("rejects", rejects, files(rejects, "day")))


def start(job: TickJob, spark: SparkSession, landing_dir: str, checkpoint_dir: str, **options) -> StreamingQuery:
    """Start the tick stream over ``landing_dir``; the options are those of :func:`landing.start`."""
    return landing.start(job.process, schemas.KLINE_PAYLOADS, spark, landing_dir, checkpoint_dir, **options)
