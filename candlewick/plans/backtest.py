"""Reports evaluated at many report times in one distributed job.

A backtest, a streaming catch-up batch, or a list of report times to render
all need a report at many ``as_of_ms`` at once. Looping on the driver would
rescan the table per time; instead the report times are a DataFrame and each
report is a set of joins and aggregations keyed by report time.

Leaderboard: per-(name, hour) partial aggregates are joined to the hours
that lie wholly inside each report time's window; only the (at most two)
partial boundary hours use raw rows. A per-report-time top-n follows.

Spikes: the shared latest set at a time t is the set of every name's newest
open time among rows closed before t. Each name's newest open time is a
step function of t, so it becomes intervals ``(a, b]`` of report times per
open-time value, merged across names. Candidates are rows whose open time's
intervals contain t. A symbol that stopped trading keeps its newest open time
latest for good, so all candles of that time are candidates at every later t;
they therefore travel with their intervals and not once per report time. A
vectorised function judges each (name, two-day) chunk: it slices each report
time's window out of the chunk's sorted rows, leaves out rows whose open time
is latest at t, and compares the candidates with the rest.
Identical stored copies are collapsed into one row with a weight first, so a
symbol stored many times over never inflates a chunk.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import candles as ops
from candlewick.schemas import empty_frame
from candlewick.operators.joins import KeySet
from candlewick.session import reliable

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
OPEN_END = 2 ** 62
# Candles are judged per (name, two-day chunk); a chunk also receives the
# rows of the last lookback before it, about 5% extra at 150 minutes.
CHUNK_MS = 2 * DAY_MS

# The per-chunk pandas function is shipped to Python workers by value, so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# -------------------------------------------------------------- leaderboard

def _totals() -> list[F.Column]:
    return [F.sum("volume").alias("volume"), F.max_by("close", "close_time_ms").alias("close"),
            F.max("close_time_ms").alias("close_time_ms")]


def _moments(rows: DataFrame) -> DataFrame:
    """Usable candles by name and close time, with the hour ``h`` of the close."""
    return ops.per_close_time(rows).withColumn("h", F.floor(F.col("close_time_ms") / F.lit(HOUR_MS)).cast("long"))


def hourly_sums(candles: DataFrame) -> DataFrame:
    """``name, h, volume, close, close_time_ms``: volume and newest close of every name and hour of close."""
    return _moments(ops.usable(candles)).groupBy("name", "h").agg(*_totals())


def leaderboard_at(candles: DataFrame, report_times: DataFrame,
                   lookback_s: int = ops.LEADERBOARD_LOOKBACK_S, n: int = ops.LEADERBOARD_N,
                   hourly: DataFrame | None = None) -> DataFrame:
    """Top-``n`` trailing volume at every ``as_of_ms`` of ``report_times``.

    Output: ``as_of_ms, rank, name, sum_volume, close``; equal to
    ``reports.top_volume`` evaluated at each report time. With stored
    ``hourly`` sums only the hours that a window's edges cut are read from
    ``candles``.
    """
    span = report_times.agg(F.min("as_of_ms").alias("lo"), F.max("as_of_ms").alias("hi")).collect()[0]
    rows = ops.usable(candles)
    if span["lo"] is not None:
        # Only rows inside some report time's window matter; the bare range
        # reaches the Parquet scan.
        rows = rows.where((F.col("close_time_ms") >= F.lit(ops.window_start_ms(int(span["lo"]), lookback_s)))
                          & (F.col("close_time_ms") < F.lit(int(span["hi"]))))

    # Hour h covers [h * HOUR, (h + 1) * HOUR); the hours from first_full to
    # last_full lie wholly inside [lo, as_of_ms).
    times = (report_times.select(F.col("as_of_ms").cast("long").alias("as_of_ms")).distinct()
             .withColumn("lo", ops.window_start_col(F.col("as_of_ms"), lookback_s).cast("long"))
             .withColumn("first_full", F.ceil(F.col("lo") / F.lit(HOUR_MS)).cast("long"))
             .withColumn("last_full", (F.floor(F.col("as_of_ms") / F.lit(HOUR_MS)) - 1).cast("long")))
    # Hours cut by either window edge: the hour holding lo (when lo is not
    # on an hour boundary) and the hour holding as_of_ms - 1.
    edge_lo = F.floor(F.col("lo") / F.lit(HOUR_MS)).cast("long")
    edge_hi = F.floor((F.col("as_of_ms") - 1) / F.lit(HOUR_MS)).cast("long")
    edges = (times.select("as_of_ms", "lo", "first_full", "last_full",
                          F.explode(F.array_distinct(F.array(edge_lo, edge_hi))).alias("h"))
             .where((F.col("h") < F.col("first_full")) | (F.col("h") > F.col("last_full"))))
    if hourly is not None:
        cut = [r[0] for r in edges.select("h").distinct().collect()]
        rows = rows.where(ops.in_periods("close_time_ms", cut, HOUR_MS))
    moments = _moments(rows)
    hourly = moments.groupBy("name", "h").agg(*_totals()) if hourly is None else hourly

    interior_hours = times.where(F.col("first_full") <= F.col("last_full")).select(
        "as_of_ms", F.explode(F.sequence("first_full", "last_full")).alias("h"))
    interior = interior_hours.join(hourly, "h").select(
        "as_of_ms", "name", "volume", "close", "close_time_ms")

    partial = (edges.join(moments, "h")
               .where((F.col("close_time_ms") >= F.col("lo")) & (F.col("close_time_ms") < F.col("as_of_ms")))
               .groupBy("as_of_ms", "name").agg(*_totals()))

    totals = interior.unionByName(partial).groupBy("as_of_ms", "name").agg(*_totals()).select(
        "as_of_ms", "name", F.col("volume").alias("sum_volume"), "close")
    ranked = ops.rank_rows(totals, [F.col("sum_volume").desc(), F.col("name").asc()], n, ["as_of_ms"])
    return ranked.select("as_of_ms", "rank", "name", "sum_volume", "close")


# ------------------------------------------------------------------- spikes

def distinct_candles(candles: DataFrame) -> DataFrame:
    """Usable candles collapsed to distinct values with a ``copies`` count."""
    return (ops.usable(candles)
            .groupBy("name", "open_time_ms", "close_time_ms", "volume")
            .agg(F.count(F.lit(1)).alias("copies")))


def latest_intervals(distinct: DataFrame) -> DataFrame:
    """When each open time is in the shared latest set: ``(open_time_ms, a, b)``.

    The value is latest for report times t with a < t <= b (b = OPEN_END when
    it is still latest after the last row). Per name, the running maximum
    of open time over close time changes at a few close times; each change
    starts an interval that ends at the next change. Intervals of one value
    from different names are then merged into disjoint ones.
    """
    per_close = distinct.groupBy("name", "close_time_ms").agg(F.max("open_time_ms").alias("o"))
    by_close = Window.partitionBy("name").orderBy("close_time_ms")
    running = per_close.withColumn(
        "m", F.max("o").over(by_close.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    changes = (running.withColumn("prev", F.lag("m").over(by_close))
               .where(F.col("prev").isNull() | (F.col("m") > F.col("prev")))
               .select("name", "close_time_ms", "m"))
    segments = changes.withColumn(
        "b", F.coalesce(F.lead("close_time_ms").over(by_close), F.lit(OPEN_END).cast("long"))) \
        .select(F.col("m").alias("open_time_ms"), F.col("close_time_ms").alias("a"), "b")
    by_start = Window.partitionBy("open_time_ms").orderBy("a", "b")
    reach = F.max("b").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = (segments.withColumn("reach", reach)
               .withColumn("new", F.when(F.col("reach").isNull() | (F.col("a") > F.col("reach")), 1).otherwise(0))
               .withColumn("island", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    return islands.groupBy("open_time_ms", "island").agg(F.min("a").alias("a"), F.max("b").alias("b")) \
        .select("open_time_ms", "a", "b")


CANDIDATES = ("lookback_s long, as_of_ms long, name string, open_time_ms long, volume double, copies long, "
              "avg_vol double, stddev_vol double")
# Report times of a chunk that are judged at once.
TIMES_AT_ONCE = 128


def _judge_chunk(lookbacks_s: list[int], k: float | None, delay_ms: int | None):
    """Pandas function that judges the candidates of one (name, chunk) at its report times."""
    columns = [c.split()[0] for c in CANDIDATES.split(", ")]

    def compute(rows: pd.DataFrame, times: pd.DataFrame) -> pd.DataFrame:
        judged = []
        if len(rows) and len(times):
            rows = rows.sort_values(["close_time_ms", "open_time_ms", "volume"], kind="mergesort")
            close, opened = rows["close_time_ms"].to_numpy(np.int64), rows["open_time_ms"].to_numpy(np.int64)
            vol, copies = rows["volume"].to_numpy(np.float64), rows["copies"].to_numpy(np.int64)
            row = np.repeat(np.arange(len(rows)), rows["latest_a"].map(len))
            after = np.maximum(np.concatenate(rows["latest_a"].to_numpy()).astype(np.int64), close[row])
            until = np.concatenate(rows["latest_b"].to_numpy()).astype(np.int64)
            every = np.sort(np.asarray(times["times"].iloc[0], np.int64))
            for t in (every[i:i + TIMES_AT_ONCE] for i in range(0, len(every), TIMES_AT_ONCE)):
                # Candidate ``row[which]`` is judged at ``t[at]``.
                first = np.searchsorted(t, after, side="right")
                count = np.maximum(np.searchsorted(t, until, side="right") - first, 0)
                at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                candidate = np.repeat(row, count)
                wanted = slice(None) if delay_ms is None else t[at] == opened[candidate] + delay_ms
                for lookback_s in lookbacks_s:
                    n, mean, sd = _baselines(close, vol, copies, t, lookback_s, at, candidate)
                    i, c = at[wanted], candidate[wanted]
                    passed = n[i] > 0
                    if k is not None:
                        passed &= vol[c] > mean[i] + k * sd[i]
                    i, c = i[passed], c[passed]
                    judged.append(pd.DataFrame({
                        "lookback_s": np.full(len(i), lookback_s, np.int64), "as_of_ms": t[i],
                        "name": np.full(len(i), rows["name"].iloc[0], object), "open_time_ms": opened[c],
                        "volume": vol[c], "copies": copies[c], "avg_vol": mean[i], "stddev_vol": sd[i]}))
        return pd.concat(judged) if judged else pd.DataFrame(columns=columns)

    return compute


def _baselines(close: np.ndarray, vol: np.ndarray, copies: np.ndarray, t: np.ndarray, lookback_s: int,
               at: np.ndarray, candidate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, mean and standard deviation of the volumes in the window of each ``t`` without its candidates."""
    i0 = np.searchsorted(close, (t // 1000 - lookback_s + 1) * 1000, side="left")
    i1 = np.searchsorted(close, t, side="left")
    idx = i0[:, None] + np.arange(max(1, int((i1 - i0).max())))[None, :]
    keep = idx < i1[:, None]
    idx = np.minimum(idx, len(close) - 1)
    inside = candidate >= i0[at]
    keep[at[inside], (candidate - i0[at])[inside]] = False
    w, v = np.where(keep, copies[idx], 0.0), vol[idx]
    n = w.sum(axis=1)
    safe_n = np.where(n > 0, n, 1.0)
    mean = (w * v).sum(axis=1) / safe_n
    mean = np.minimum(np.maximum(mean, np.where(keep, v, np.inf).min(axis=1)), np.where(keep, v, -np.inf).max(axis=1))
    dev = np.where(keep, v - mean[:, None], 0.0)
    return n, mean, np.sqrt((w * dev * dev).sum(axis=1) / safe_n)


def _chunk(moment: F.Column) -> F.Column:
    return F.floor(moment / F.lit(CHUNK_MS)).cast("long")


def _chunks_of(reach_ms: int, last_time: int, delay_ms: int | None) -> F.Column:
    """The chunks in which a candle belongs to a baseline or is a candidate."""
    close = F.col("close_time_ms")
    baseline = F.sequence(_chunk(close), _chunk(close + F.lit(reach_ms)))
    if delay_ms is not None:
        return F.array_distinct(F.concat(baseline, F.array(_chunk(F.col("open_time_ms") + F.lit(delay_ms)))))

    def while_latest(a: F.Column, b: F.Column) -> F.Column:
        first, last = F.greatest(a, close) + 1, F.least(b, F.lit(last_time))
        return F.when(first <= last, F.sequence(_chunk(first), _chunk(last))).otherwise(F.array().cast("array<bigint>"))

    return F.array_distinct(F.concat(baseline, F.flatten(F.zip_with("latest_a", "latest_b", while_latest))))


def judged_candles(distinct: DataFrame, intervals: DataFrame, report_times: DataFrame, last_time: int,
                   lookbacks_s: list[int], k: float | None, delay_ms: int | None) -> DataFrame:
    """The candidates at each report time with their name's baseline, by lookback (see ``CANDIDATES``).

    A row belongs to the chunk of its close time, to all chunks that begin
    within one lookback after it, so that every report time finds its whole
    window in its own chunk, and to those in which it is a candidate.
    """
    latest = intervals.groupBy("open_time_ms").agg(F.collect_list("a").alias("latest_a"), F.collect_list("b").alias("latest_b"))
    none = F.array().cast("array<bigint>")
    rows = distinct.where("name is not null").join(latest, "open_time_ms", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("latest_a", "latest_b")})
    chunked = rows.withColumn("chunk", F.explode(_chunks_of(max(lookbacks_s) * 1000 + 1000, last_time, delay_ms)))
    # One row for each name and chunk holds the chunk's report times.
    times = report_times.groupBy(_chunk(F.col("as_of_ms")).alias("chunk")).agg(F.collect_list("as_of_ms").alias("times"))
    names = distinct.where("name is not null").select(F.col("name").alias("name")).distinct()
    # The pandas stage is CPU-heavy for its few bytes, so both sides are hash
    # partitioned explicitly: adaptive coalescing (sized by bytes) would
    # otherwise squeeze the whole stage into one task. The cogroup reuses this
    # partitioning without another exchange.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (chunked.repartition(parts, "name", "chunk").groupBy("name", "chunk")
            .cogroup(names.crossJoin(times).repartition(parts, "name", "chunk").groupBy("name", "chunk"))
            .applyInPandas(_judge_chunk(lookbacks_s, k, delay_ms), CANDIDATES))


def newest_open_before(candles: DataFrame, bound: int, daily: DataFrame | None = None) -> DataFrame:
    """Each name's newest open time among usable rows closed before ``bound``.

    ``daily`` optionally holds ``(name, close_day, newest_open)`` per UTC close
    day (see ``daily_newest``); whole days before ``bound``'s day are then read
    from it and only ``bound``'s own day from the rows. Output ``(name, m)``.
    """
    rows = ops.usable(candles)
    if daily is None:
        older = rows.where(F.col("close_time_ms") < F.lit(bound))
        return older.groupBy("name").agg(F.max("open_time_ms").alias("m"))
    day_start = bound // DAY_MS * DAY_MS
    same_day = rows.where((F.col("close_time_ms") >= F.lit(day_start)) & (F.col("close_time_ms") < F.lit(bound))
                          & (F.col("open_time_ms") >= F.lit(open_floor(daily, day_start)))) \
        .select("name", F.col("open_time_ms").alias("m"))
    whole_days = daily.where(F.col("close_day") < F.lit(day_start // DAY_MS)) \
        .select("name", F.col("newest_open").alias("m"))
    return same_day.unionByName(whole_days).groupBy("name").agg(F.max("m").alias("m"))


def daily_newest(candles: DataFrame) -> DataFrame:
    """Per name and UTC close day: the newest open time and the newest close.

    A summary one row per symbol-day, small next to the candles, that lets a
    recurring job find a name's newest open time before any time without
    rescanning history.
    """
    return (ops.usable(candles)
            .groupBy("name", F.floor(F.col("close_time_ms") / F.lit(DAY_MS)).cast("long").alias("close_day"))
            .agg(F.max("open_time_ms").alias("newest_open"), F.max("close_time_ms").alias("newest_close"),
                 F.min("open_time_ms").alias("oldest_open")))


def open_floor(daily: DataFrame, close_ms: int) -> int:
    """A lower bound on the open time of every usable row closed at or after
    ``close_ms``: the oldest open time of the close days from its day on.

    Filtering on it is exact (it only drops rows that close earlier) and,
    being a filter on a candle key, passes below per-candle aggregates and
    reaches the Parquet scan, where file statistics skip old files.
    """
    value = daily.where(F.col("close_day") >= F.lit(int(close_ms) // DAY_MS)) \
        .agg(F.min("oldest_open")).collect()[0][0]
    return int(close_ms) if value is None else min(int(value), int(close_ms))


def rows_for_times_after(candles: DataFrame, first_time: int,
                         lookback_s: int = ops.SPIKE_LOOKBACK_S, daily: DataFrame | None = None) -> DataFrame:
    """The usable rows that spike reports at times >= ``first_time`` can see.

    Baselines only reach back one lookback before ``first_time`` (bound B).
    Older rows matter only through each name's newest open time before B,
    which may stay in the shared latest set; the old rows at those times, one
    per name, are kept. Each name's running maximum is
    then exact for every time after B, so every later report is unchanged.
    The close-time range and the range of the old open times both reach the
    Parquet scan.
    """
    bound = ops.window_start_ms(first_time, lookback_s)
    rows = ops.usable(candles)
    recent = rows.where(F.col("close_time_ms") >= F.lit(bound))
    if daily is not None:
        recent = recent.where(F.col("open_time_ms") >= F.lit(open_floor(daily, bound)))
    older = rows.where(F.col("close_time_ms") < F.lit(bound))
    prefix = KeySet.of(newest_open_before(candles, bound, daily), "m")
    return recent.unionByName(prefix.filter(older, "open_time_ms", keep=True))


def candidates_by_lookback(candles: DataFrame, report_times: DataFrame, lookbacks_s: list[int],
                           daily: DataFrame | None = None, k: float | None = None,
                           delay_ms: int | None = None) -> DataFrame:
    """``candidates_at`` for several lookbacks at once, told apart by ``lookback_s``.

    With ``k`` only candidates above that threshold are returned, with
    ``delay_ms`` only those judged exactly so long after they opened.
    """
    times = report_times.select(F.col("as_of_ms").cast("long").alias("as_of_ms")).distinct()
    span = times.agg(F.min("as_of_ms").alias("lo"), F.max("as_of_ms").alias("hi")).collect()[0]
    last = span["hi"]
    if last is None:
        return empty_frame(candles.sparkSession, CANDIDATES)
    visible = rows_for_times_after(candles, int(span["lo"]), max(lookbacks_s), daily).where(F.col("close_time_ms") < F.lit(int(last)))
    distinct = reliable(distinct_candles(visible))
    intervals = reliable(latest_intervals(distinct))
    return judged_candles(distinct, intervals, times, int(last), [int(s) for s in lookbacks_s], k, delay_ms)


def candidates_at(candles: DataFrame, report_times: DataFrame, lookback_s: int = ops.SPIKE_LOOKBACK_S,
                  daily: DataFrame | None = None, k: float | None = None, delay_ms: int | None = None) -> DataFrame:
    """The candles judged at every ``as_of_ms`` of ``report_times``, each with its name's baseline then.

    Output: ``as_of_ms, name, open_time_ms, volume, copies, avg_vol, stddev_vol``,
    one row for equal copies of a candle.
    """
    return candidates_by_lookback(candles, report_times, [lookback_s], daily, k, delay_ms).drop("lookback_s")


def spikes_at(candles: DataFrame, report_times: DataFrame, lookback_s: int = ops.SPIKE_LOOKBACK_S,
              k: float = ops.SPIKE_K, daily: DataFrame | None = None, delay_ms: int | None = None) -> DataFrame:
    """Volume spikes (shared latest set) at every ``as_of_ms`` of ``report_times``.

    Output: ``as_of_ms, name, open_time_ms, volume, avg_vol``, equal to
    ``reports.volume_spikes`` evaluated at each report time. With ``delay_ms``
    only candles that opened exactly so long before are reported.
    """
    alerts = ops.sigma_threshold(candidates_at(candles, report_times, lookback_s, daily, float(k), delay_ms), k)
    return alerts.select("as_of_ms", "name", "open_time_ms", "volume", "avg_vol",
                         F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy")) \
        .drop("_copy")
