"""The candle reports: volume spikes and the trailing-day leaderboard.

Every report takes an explicit report time ``as_of_ms`` (epoch ms, UTC) and
sees only candles that closed before it, so a report can be recomputed for
any past time and gives the same answer every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import candles as ops
from candlewick.operators.joins import broadcast_if_bounded

SHARED = "shared"
PER_SYMBOL = "per_symbol"


def spike_candidates(candles: DataFrame, as_of_ms: int, lookback_s: int = ops.SPIKE_LOOKBACK_S,
                     latest: str = SHARED) -> DataFrame:
    """Candidate rows joined to their name's baseline, before the threshold.

    ``latest='shared'``: the candidates are rows whose open time is the newest
    open time of *any* name (the set L), and L's rows are left out of every
    baseline, so a lagging name's last open time counts for all names.
    ``latest='per_symbol'``: each name's own newest rows are its candidates and
    its other rows in the lookback its baseline.

    Output: ``(name, open_time_ms, volume, avg_vol, stddev_vol)``.
    """
    closed = ops.closed_before(candles, as_of_ms)
    recent = ops.in_window(closed, as_of_ms, lookback_s)
    if latest == SHARED:
        keys = ops.latest_set(closed)
        candidates = ops.latest_candles(closed, keys)
        baseline = ops.volume_stats(ops.history_candles(recent, keys))
    elif latest == PER_SYMBOL:
        newest = broadcast_if_bounded(ops.latest_open_time(closed))
        candidates = closed.join(
            newest, (closed["name"] == newest["name"])
            & (closed["open_time_ms"] == newest["latest_open_ms"]), "left_semi")
        own = recent.join(newest, "name", "inner").where(
            F.col("open_time_ms") != F.col("latest_open_ms"))
        baseline = ops.volume_stats(own)
    else:
        raise ValueError(f"latest must be '{SHARED}' or '{PER_SYMBOL}', not {latest!r}")
    joined = ops.join_baseline(candidates.select("name", "open_time_ms", "volume"), baseline)
    return joined.select("name", "open_time_ms", "volume", "avg_vol", "stddev_vol")


def volume_spikes(candles: DataFrame, as_of_ms: int, lookback_s: int = ops.SPIKE_LOOKBACK_S,
                  k: float = ops.SPIKE_K, latest: str = SHARED) -> DataFrame:
    """Newest candles whose volume exceeds their baseline mean by more than k sigma.

    Output: ``(name, open_time_ms, volume, avg_vol)``, one row per alerting
    candidate row (repeated rows alert once each).
    """
    joined = spike_candidates(candles, as_of_ms, lookback_s, latest)
    return ops.sigma_threshold(joined, k).select("name", "open_time_ms", "volume", "avg_vol")


def volume_by_name(candles: DataFrame, as_of_ms: int,
                   lookback_s: int = ops.LEADERBOARD_LOOKBACK_S) -> DataFrame:
    """Trailing volume and latest close per name with a row in the lookback.

    The latest close of a name ranges over all its history before ``as_of_ms``,
    but a name with a row in the window has its newest row in the window too,
    so one aggregate over the window rows (a pushed-down scan) gives both.
    Output: ``(name, sum_volume, close, n)``.
    """
    window = ops.trailing_window(candles, as_of_ms, lookback_s)
    return ops.per_close_time(window).groupBy("name").agg(
        F.sum("volume").alias("sum_volume"), F.max_by("close", "close_time_ms").alias("close"), F.sum("n").alias("n"))


def top_volume(candles: DataFrame, as_of_ms: int, lookback_s: int = ops.LEADERBOARD_LOOKBACK_S,
               n: int = ops.LEADERBOARD_N) -> DataFrame:
    """Top ``n`` names by trailing volume: ``(rank, name, sum_volume, close)``."""
    totals = volume_by_name(candles, as_of_ms, lookback_s)
    ranked = ops.rank_rows(totals, [F.col("sum_volume").desc(), F.col("name").asc()], n)
    return ranked.select("rank", "name", "sum_volume", "close")


def top_k_by_aggregate(candles: DataFrame, k: int = ops.LEADERBOARD_N) -> DataFrame:
    """Top ``k`` names by total volume over all usable candles."""
    totals = ops.volume_sum(ops.usable(candles))
    ranked = ops.rank_rows(totals, [F.col("sum_volume").desc(), F.col("name").asc()], k)
    return ranked.select("rank", "name", "sum_volume")
