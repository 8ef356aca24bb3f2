"""Runnable jobs: each reads a folder of landed tables and returns a DataFrame.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds
``candles.parquet``, ``kline_payloads.parquet``, ``exchange_info.parquet`` and
``futures_snapshots.parquet``. Report times that a job needs are taken from
the data (the newest tick or hour the tables cover), so a job's answer is
reproducible. Jobs that store tables write them under a fresh folder inside
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions import columns as fn
from candlewick.functions.text import fence
from candlewick.operators import candles as ops
from candlewick.operators import klines, snapshot, symbols
from candlewick.operators.joins import broadcast_if_bounded
from candlewick.plans import audits, backtest, digest, ingest, prices, render, reports, times
from candlewick.session import new_run_dir, reliable
from candlewick.sources import payloads, tables
from candlewick.streaming import digest as digest_stream
from candlewick.streaming import ticks


def _spike_time(candles: DataFrame) -> int:
    t = times.newest_spike_time(candles)
    return 0 if t is None else t


def _leaderboard_time(candles: DataFrame) -> int:
    t = times.newest_leaderboard_time(candles)
    return 0 if t is None else t


# ------------------------------------------------------------ spike report

def volume_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spike alerts at the newest tick, shared latest set."""
    candles = tables.read_candles(spark, base_dir)
    return reports.volume_spikes(candles, _spike_time(candles))


def volume_spikes_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spike alerts at the newest tick, each name judged on its own newest candle."""
    candles = tables.read_candles(spark, base_dir)
    return reports.volume_spikes(candles, _spike_time(candles), latest=reports.PER_SYMBOL)


def latest_open_time(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    return ops.latest_open_time(ops.usable(candles))


def volume_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    as_of = _spike_time(candles)
    closed = ops.closed_before(candles, as_of)
    return ops.volume_baseline(closed, as_of).select("name", "n", "avg_vol", "stddev_vol")


def latest_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    closed = ops.closed_before(candles, _spike_time(candles))
    return ops.latest_candles(closed)


def history_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    closed = ops.closed_before(candles, _spike_time(candles))
    return ops.history_candles(closed)


def join_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    return reports.spike_candidates(candles, _spike_time(candles))


def sigma_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    return ops.sigma_threshold(reports.spike_candidates(candles, _spike_time(candles)), ops.SPIKE_K)


def trailing_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles of the trailing day before the newest leaderboard time."""
    candles = tables.read_candles(spark, base_dir)
    return ops.trailing_window(candles, _leaderboard_time(candles), ops.LEADERBOARD_LOOKBACK_S)


# -------------------------------------------------------------- leaderboard

def top_volume_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    return reports.top_volume(candles, _leaderboard_time(candles))


def join_latest_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing-day rows, each with its name's latest close."""
    candles = tables.read_candles(spark, base_dir)
    as_of = _leaderboard_time(candles)
    window = ops.trailing_window(candles, as_of, ops.LEADERBOARD_LOOKBACK_S)
    # As in the leaderboard, a name's newest row before as_of lies in its window.
    closes = broadcast_if_bounded(ops.latest_close(window).select("name", F.col("close").alias("latest_close")))
    return (window.join(closes, "name", "inner")
            .select("id", "name", "open_time_ms", "volume", "latest_close"))


def latest_close(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    return ops.latest_close(ops.usable(candles))


def volume_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    return ops.volume_sum(ops.usable(candles)).select("name", "n", "sum_volume")


def top_k_by_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_k_by_aggregate(tables.read_candles(spark, base_dir))


def population_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.population_stddev(tables.read_candles(spark, base_dir))


def candle_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicate the candle table, store it, and return the stored rows."""
    root = new_run_dir(spark, "candle_dedup")
    deduped = ops.candle_dedup(tables.read_candles(spark, base_dir))
    tables.replace_table(deduped, root, schemas.STORED_CANDLES)
    return tables.read_table(spark, root, schemas.STORED_CANDLES)


def resample_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles of 15 minutes, one hour and one day, rolled up from the stored ones."""
    return ops.resample(ops.candle_dedup(ops.usable(tables.read_candles(spark, base_dir))))


def universe_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every USDT symbol listed or stored, when it was listed and which candles are stored."""
    info = tables.read_exchange_info(spark, base_dir)
    listed = payloads.decode_symbols(info).where(F.col("symbol").endswith("USDT")).groupBy("symbol").agg(
        F.min("fetched_ms").alias("first_listed_ms"), F.max("fetched_ms").alias("last_listed_ms"))
    now = symbols.symbol_universe(info).withColumn("listed_now", F.lit(True))
    # Copies of a candle go before they are counted.
    stored = tables.read_candles(spark, base_dir).select("name", "open_time_ms").distinct().groupBy(
        F.col("name").alias("symbol")).agg(F.count("open_time_ms").alias("n_candles"), F.min("open_time_ms").alias(
            "first_open_ms"), F.max("open_time_ms").alias("last_open_ms"))
    return listed.join(now, "symbol", "left").join(stored, "symbol", "full").select(
        "symbol", "first_listed_ms", "last_listed_ms", F.coalesce("listed_now", F.lit(False)).alias("listed_now"),
        F.coalesce("n_candles", F.lit(0)).alias("n_candles"), "first_open_ms", "last_open_ms")


def int_pow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer powers with each symbol's hourly candle count as exponent."""
    hour = (F.floor(F.col("open_time_ms") / 3_600_000) * 3_600_000).cast("long")
    counts = tables.read_candles(spark, base_dir).where("open_time_ms is not null").groupBy(
        "name", hour.alias("hour_ms")).agg(F.count("*").alias("n"))
    return counts.select("name", "hour_ms", "n", fn.int_pow(F.lit(2), "n").alias("pow_2"),
                         fn.int_pow(F.lit(-2), "n").alias("pow_minus_2"), fn.int_pow(F.lit(10), "n").alias("pow_10"),
                         fn.int_pow(F.lit(2), -F.col("n")).alias("pow_2_inverse"))


# ------------------------------------------------------------ kline ingest

def decode_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.decode_klines(tables.read_kline_payloads(spark, base_dir)) \
        .select("response_id", "symbol", "pos", "size", "slots")


def drop_forming_candle(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = payloads.decode_klines(tables.read_kline_payloads(spark, base_dir))
    return klines.drop_forming_candle(decoded).select("response_id", "symbol", "pos", "size", "slots")


def project_candle(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = payloads.decode_klines(tables.read_kline_payloads(spark, base_dir))
    return klines.project_candle(klines.drop_forming_candle(decoded))


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = ingest.typed_closed_elements(tables.read_kline_payloads(spark, base_dir))
    return klines.rejects(typed)


def backfill_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = ingest.backfill_candles(tables.read_exchange_info(spark, base_dir),
                                    tables.read_kline_payloads(spark, base_dir))
    return klines.valid_candles(typed).select(*schemas.CANDLE_COLUMNS)


def startup_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the start-up load into a fresh folder and return the stored candles."""
    result = ingest.run_startup_backfill(tables.read_exchange_info(spark, base_dir),
                                         tables.read_kline_payloads(spark, base_dir),
                                         new_run_dir(spark, "startup_backfill"))
    return tables.read_stored_candles(spark, result.candles_root).select(*schemas.CANDLE_COLUMNS)


def replace_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the stored candle table from the backfill; a rerun leaves the same rows."""
    root = new_run_dir(spark, "replace_candles") + "/candles"
    typed = ingest.backfill_candles(tables.read_exchange_info(spark, base_dir),
                                    tables.read_kline_payloads(spark, base_dir))
    fresh = klines.valid_candles(typed).select(*schemas.CANDLE_COLUMNS)
    tables.replace_candles(fresh, root)
    return tables.read_stored_candles(spark, root).select(*schemas.CANDLE_COLUMNS)


def append_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the tick candles next to the landed ones, which stay unread and unwritten, and return the table."""
    root = new_run_dir(spark, "append_candles") + "/candles"
    new_rows = klines.valid_candles(ingest.tick_candles(tables.read_kline_payloads(spark, base_dir)))
    tables.append_candles(new_rows.select(*schemas.CANDLE_COLUMNS), root)
    appended = tables.read_stored_candles(spark, root).select(*schemas.CANDLE_COLUMNS)
    return tables.read_candles(spark, base_dir).select(*schemas.CANDLE_COLUMNS).unionByName(appended)


# ----------------------------------------------------------------- symbols

def decode_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.decode_symbols(tables.read_exchange_info(spark, base_dir))


def filter_quote_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = payloads.decode_symbols(tables.read_exchange_info(spark, base_dir))
    return symbols.filter_quote_suffix(decoded).select("response_id", "pos", "symbol")


def symbol_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return symbols.symbol_count(tables.read_exchange_info(spark, base_dir))


def symbol_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return symbols.symbol_universe(tables.read_exchange_info(spark, base_dir))


def symbol_list_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the universe as text lines and read it back."""
    root = new_run_dir(spark, "symbol_list") + "/symbols"
    universe = symbols.symbol_universe(tables.read_exchange_info(spark, base_dir))
    tables.write_lines(universe, "symbol", root)
    return tables.read_lines(spark, root, "symbol")


# ---------------------------------------------------------------- snapshot

def decode_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.decode_snapshot(tables.read_futures_snapshots(spark, base_dir))


def filter_perpetual(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = payloads.decode_snapshot(tables.read_futures_snapshots(spark, base_dir))
    return snapshot.filter_perpetual(decoded)


def project_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = payloads.decode_snapshot(tables.read_futures_snapshots(spark, base_dir))
    return snapshot.project_snapshot(snapshot.filter_perpetual(decoded))


def scan_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.scan_snapshot(tables.read_futures_snapshots(spark, base_dir))


def _current_snapshot(spark: SparkSession, base_dir: str):
    """Newest hour and its snapshot, materialised once: every ranking and text
    of the current snapshot reuses it instead of decoding the JSON again."""
    hour, current = snapshot.current_snapshot(tables.read_futures_snapshots(spark, base_dir))
    return hour, reliable(current)


def current_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored snapshot with the newest hour's contracts; read it back."""
    _, current = _current_snapshot(spark, base_dir)
    root = new_run_dir(spark, "snapshot") + "/snapshot"
    tables.replace_table(current, root, schemas.SNAPSHOT)
    return tables.read_table(spark, root, schemas.SNAPSHOT)


def top_k_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten contracts of the current snapshot with the highest last price."""
    _, current = _current_snapshot(spark, base_dir)
    return snapshot.top_k_by_column(current, "last", "DESC", 10).select("rank", "name", "value")


def top_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten largest one-hour gainers of the current snapshot."""
    _, current = _current_snapshot(spark, base_dir)
    return snapshot.top_movers(current, 1, 10, "DESC")


def top_gainers_1h(spark: SparkSession, base_dir: str) -> DataFrame:
    _, current = _current_snapshot(spark, base_dir)
    return snapshot.top_movers(current, 1, 5, "DESC")


def top_losers_1h(spark: SparkSession, base_dir: str) -> DataFrame:
    _, current = _current_snapshot(spark, base_dir)
    return snapshot.top_movers(current, 1, 5, "ASC")


def top_gainers_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    _, current = _current_snapshot(spark, base_dir)
    return snapshot.top_movers(current, 24, 5, "DESC")


def top_losers_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    _, current = _current_snapshot(spark, base_dir)
    return snapshot.top_movers(current, 24, 5, "ASC")


def top_snapshot_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    _, current = _current_snapshot(spark, base_dir)
    return snapshot.top_snapshot_volume(current, 10)


# -------------------------------------------------------------- functions

def epoch_to_time(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    return candles.select("id", "close_time_ms", fn.epoch_to_time("close_time_ms").alias("close_time"))


RANDOM_SEED = 42


def rand63(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    return candles.select("id", fn.rand63("id", RANDOM_SEED).alias("r"))


def lookback_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every HH:59:59 the candles cover: the report instant and both cutoffs.

    ``spike_cutoff`` and ``day_cutoff`` are the report time (truncated to the
    second) minus 150 minutes and minus one day; candles that close after a
    cutoff, compared in whole seconds, are inside that report's window.
    """
    candles = tables.read_candles(spark, base_dir)
    report_times = times.leaderboard_times(candles)
    return report_times.select(
        "as_of_ms", fn.epoch_to_time("as_of_ms").alias("as_of"),
        fn.lookback_cutoff("as_of_ms", ops.SPIKE_LOOKBACK_S).alias("spike_cutoff"),
        fn.lookback_cutoff("as_of_ms", ops.LEADERBOARD_LOOKBACK_S).alias("day_cutoff"))


def symbol_price_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer price and quantity scales (10^precision) of every listed symbol."""
    return symbols.price_scales(tables.read_exchange_info(spark, base_dir))


def scale_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candle volumes in millions and current-snapshot changes in percent."""
    candles = tables.read_candles(spark, base_dir).select(
        F.lit("candle").alias("kind"), F.col("id").alias("ref"), "name",
        fn.millions("volume").alias("value"))
    _, current = _current_snapshot(spark, base_dir)
    changes = current.select(
        "name", F.explode(F.array(
            F.struct(F.lit("change_1h").alias("kind"), fn.percent("change_1h").alias("value")),
            F.struct(F.lit("change_24h").alias("kind"), fn.percent("change_24h").alias("value")))).alias("x")) \
        .select(F.col("x.kind").alias("kind"), F.lit(None).cast("long").alias("ref"), "name",
                F.col("x.value").alias("value"))
    return candles.unionByName(changes)


# ------------------------------------------------------------------ render

def _one_time(spark: SparkSession, as_of_ms: int) -> DataFrame:
    return spark.range(1).select(F.lit(int(as_of_ms)).cast("long").alias("as_of_ms"))


def _spike_texts(candles: DataFrame, report_times: DataFrame, venue: str) -> DataFrame:
    alerts = backtest.spikes_at(candles, report_times)
    lines = render.with_spike_line(alerts).select("as_of_ms", "name", "open_time_ms", "line")
    return render.assemble(lines, report_times, ["as_of_ms"], ["name", "open_time_ms"],
                           render.spike_title(venue) + render.SPIKE_HEADER)


def _top_volume_texts(candles: DataFrame, report_times: DataFrame, venue: str) -> DataFrame:
    board = backtest.leaderboard_at(candles, report_times)
    lines = render.with_top_volume_line(board).select("as_of_ms", "rank", "line")
    return render.assemble(lines, report_times, ["as_of_ms"], ["rank"],
                           render.top_volume_title(venue) + render.TOP_VOLUME_HEADER)


def format_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    alerts = reports.volume_spikes(candles, _spike_time(candles))
    return render.with_spike_line(alerts).select("name", "open_time_ms", "line")


def _newest_spike_text(spark: SparkSession, base_dir: str, latest: str) -> DataFrame:
    candles = tables.read_candles(spark, base_dir)
    as_of = _spike_time(candles)
    alerts = reports.volume_spikes(candles, as_of, latest=latest).withColumn("as_of_ms", F.lit(as_of).cast("long"))
    lines = render.with_spike_line(alerts).select("as_of_ms", "name", "open_time_ms", "line")
    return render.assemble(lines, _one_time(spark, as_of), ["as_of_ms"], ["name", "open_time_ms"],
                           render.spike_title(render.CANDLE_VENUE) + render.SPIKE_HEADER)


def spike_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unusual-volume message at the newest tick."""
    return _newest_spike_text(spark, base_dir, reports.SHARED)


def spike_report_per_symbol_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same message with each symbol judged by its own newest candle."""
    return _newest_spike_text(spark, base_dir, reports.PER_SYMBOL)


def top_volume_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-volume message at the newest HH:59:59."""
    candles = tables.read_candles(spark, base_dir)
    as_of = _leaderboard_time(candles)
    board = reports.top_volume(candles, as_of).withColumn("as_of_ms", F.lit(as_of).cast("long"))
    lines = render.with_top_volume_line(board).select("as_of_ms", "rank", "line")
    return render.assemble(lines, _one_time(spark, as_of), ["as_of_ms"], ["rank"],
                           render.top_volume_title(render.CANDLE_VENUE) + render.TOP_VOLUME_HEADER)


def _snapshot_text(spark: SparkSession, hour: int | None, rows: DataFrame, with_line, head: str) -> DataFrame:
    keys = spark.range(1).select(F.lit(hour).cast("long").alias("snapshot_hour"))
    lines = with_line(rows).select(F.lit(hour).cast("long").alias("snapshot_hour"), "rank", "line")
    return render.assemble(lines, keys, ["snapshot_hour"], ["rank"], head)


def movers_text(spark: SparkSession, hour: int | None, current: DataFrame, horizon_h: int, n: int,
                direction: str, venue: str = render.SNAPSHOT_VENUE) -> DataFrame:
    movers = snapshot.top_movers(current, horizon_h, n, direction)
    head = render.movers_title(venue, horizon_h, n, direction) + render.MOVERS_HEADER
    return _snapshot_text(spark, hour, movers, render.with_movers_line, head)


def snapshot_volume_text(spark: SparkSession, hour: int | None, current: DataFrame,
                         venue: str = render.SNAPSHOT_VENUE) -> DataFrame:
    top = snapshot.top_snapshot_volume(current, 10)
    head = render.snapshot_volume_title(venue) + render.SNAPSHOT_VOLUME_HEADER
    return _snapshot_text(spark, hour, top, render.with_snapshot_volume_line, head)


def movers_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five one-hour gainers of the current snapshot, as text."""
    hour, current = _current_snapshot(spark, base_dir)
    return movers_text(spark, hour, current, 1, 5, "DESC")


def snapshot_volume_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    hour, current = _current_snapshot(spark, base_dir)
    return snapshot_volume_text(spark, hour, current)


def compose_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top volume, then top five one-hour gainers and losers, as one message."""
    hour, current = _current_snapshot(spark, base_dir)
    hourly = current.withColumn("snapshot_hour", F.lit(hour).cast("long"))
    hours = spark.range(0 if hour is None else 1).select(F.lit(hour).cast("long").alias("snapshot_hour"))
    return digest.digest_texts(hourly, hours)


def assemble_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-volume messages for every HH:59:59 the candle table covers."""
    candles = tables.read_candles(spark, base_dir)
    return _top_volume_texts(candles, times.leaderboard_times(candles), render.CANDLE_VENUE)


def fence_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fenced unusual-volume messages for every HH:59:59 the table covers."""
    candles = tables.read_candles(spark, base_dir)
    texts = _spike_texts(candles, times.leaderboard_times(candles), render.CANDLE_VENUE)
    return texts.select("as_of_ms", F.lit(True).alias("markdown"), fence(F.col("text"), True).alias("text"))


def outbox_messages(candles: DataFrame, report_times: DataFrame, venue: str = render.CANDLE_VENUE) -> DataFrame:
    """Both candle reports at each report time, fenced for Markdown delivery."""
    spikes = _spike_texts(candles, report_times, venue).withColumn("report", F.lit("volume_spikes"))
    board = _top_volume_texts(candles, report_times, venue).withColumn("report", F.lit("top_volume_24h"))
    return spikes.unionByName(board).select(
        "report", "as_of_ms", F.lit(True).alias("markdown"), fence(F.col("text"), True).alias("text"))


def report_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver both reports for every HH:59:59 and read the outbox."""
    candles = tables.read_candles(spark, base_dir)
    root = new_run_dir(spark, "outbox") + "/outbox"
    messages = reliable(outbox_messages(candles, times.leaderboard_times(candles)))
    tables.deliver(messages, root)
    return tables.read_outbox(spark, root)


def outbox_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the outbox log to the last message of each report and report time; return the compacted outbox."""
    root = new_run_dir(spark, "outbox_compaction") + "/outbox"
    log = tables.read_outbox_log(spark, base_dir)
    tables.compact_outbox(log, root)
    return tables.outbox_messages(log, root)


def delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report and day, the scheduled messages that never went out, and those sent again, changed or lost."""
    return audits.delivery_audit(tables.read_outbox_log(spark, base_dir))


def response_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and day, how many responses brought data, were empty, were errors or were broken."""
    return audits.response_audit(tables.read_kline_payloads(spark, base_dir), tables.read_exchange_info(spark, base_dir),
                                 tables.read_futures_snapshots(spark, base_dir))


# --------------------------------------------------------------- backtests

def spike_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spike alerts at every tick time the candle table covers."""
    candles = tables.read_candles(spark, base_dir)
    return backtest.spikes_at(candles, times.spike_times(candles))


def leaderboard_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trailing-day leaderboard at every HH:59:59 the table covers."""
    candles = tables.read_candles(spark, base_dir)
    return backtest.leaderboard_at(candles, times.leaderboard_times(candles))


def _judged(candles: DataFrame) -> DataFrame:
    """Past alerts on just-closed candles, with the price changes that followed."""
    spikes = backtest.spikes_at(candles, times.spike_times(candles), delay_ms=prices.ALERT_DELAY_MS)
    alerts = reliable(prices.fresh_alerts(spikes))
    return prices.outcomes(candles, alerts, _spike_time(candles))


def spike_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past spike alert with its symbol's price and the change one hour and 24 hours later."""
    return _judged(tables.read_candles(spark, base_dir))


def alert_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each lookback and threshold would have alerted, and how far prices moved afterwards."""
    candles = tables.read_candles(spark, base_dir)
    return prices.tuning(candles, times.spike_times(candles), _spike_time(candles))


# --------------------------------------------------------------- streaming

def _run_tick_stream(spark: SparkSession, base_dir: str, name: str, alerts: bool, leaderboard: bool):
    root = new_run_dir(spark, name)
    job = ticks.TickJob(tables.read_candles(spark, base_dir), root, alerts=alerts, leaderboard=leaderboard)
    folder, files = tables.landing(spark, base_dir, "kline_payloads")
    query = ticks.start(job, spark, folder, f"{root}/checkpoint", file_glob=files)
    query.awaitTermination()
    return job


def tick_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed tick responses into the store; return the appended candles."""
    job = _run_tick_stream(spark, base_dir, "tick_ingest", alerts=False, leaderboard=False)
    return job.ticks(spark).select(*schemas.CANDLE_COLUMNS)


def tick_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the tick responses; return the newest alerts of every tick report time."""
    job = _run_tick_stream(spark, base_dir, "tick_spike_alerts", alerts=True, leaderboard=False)
    return job.alert_view(spark)


def hourly_volume_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the tick responses; return the newest leaderboard of every HH:59:59."""
    job = _run_tick_stream(spark, base_dir, "hourly_volume_leaderboard", alerts=False, leaderboard=True)
    return job.board_view(spark)


def stream_store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the tick responses with all reports, rewrite the small files it left, and count rows and files by day."""
    job = _run_tick_stream(spark, base_dir, "stream_store_compaction", alerts=True, leaderboard=True)
    job.compact(spark)
    return job.stored_files(spark)


def candle_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move old candles that no report needs to an archive; returns the stored candle table afterwards."""
    job = ticks.TickJob(tables.read_candles(spark, base_dir), new_run_dir(spark, "candle_retention"))
    job.retire(spark)
    return job.landed(spark)


def candle_gap_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the tick responses, then fill the store's gaps from the backfill responses; returns the gaps."""
    job = _run_tick_stream(spark, base_dir, "candle_gap_repair", alerts=False, leaderboard=False)
    landed = ingest.typed_closed_elements(tables.read_kline_payloads(spark, base_dir), klines.BACKFILL_LIMIT)
    return job.repair(reliable(klines.valid_candles(landed)))


def venue_price_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hour's perpetual contracts against the last candle of the same coin on the other venue."""
    job = _run_tick_stream(spark, base_dir, "venue_price_gap", alerts=False, leaderboard=False)
    contracts = snapshot.hourly_snapshots(tables.read_futures_snapshots(spark, base_dir))
    return prices.venue_gaps(reliable(contracts.select("snapshot_hour", "snapshot_ms", "name", "last")), job.store(spark))


def hourly_snapshot_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed futures responses; return every hour's digest sections."""
    root = new_run_dir(spark, "hourly_snapshot_digest")
    job = digest_stream.DigestJob(root)
    folder, files = tables.landing(spark, base_dir, "futures_snapshots")
    query = digest_stream.start(job, spark, folder, f"{root}/checkpoint", file_glob=files)
    query.awaitTermination()
    return job.sections(spark)
