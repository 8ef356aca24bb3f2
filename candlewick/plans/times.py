"""Report times taken from the data, so replays give the same answers.

The spike report runs 5 s after each 3-minute boundary; its report time for
a candle that closed at ``c`` is ``c + 5001`` (the boundary is ``c + 1``).
The leaderboard runs at HH:59:59, i.e. one second before each hour boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.candles import usable

HOUR_MS = 3_600_000
TICK_DELAY_MS = 5001
LEADERBOARD_OFFSET_MS = 1000


def spike_time_of(close_time_ms: Column) -> Column:
    return close_time_ms + F.lit(TICK_DELAY_MS)


def newest_spike_time(candles: DataFrame) -> int | None:
    """Report time of the tick after the newest usable candle."""
    row = usable(candles).agg(F.max("close_time_ms").alias("m")).collect()[0]
    return None if row["m"] is None else int(row["m"]) + TICK_DELAY_MS


def newest_leaderboard_time(candles: DataFrame) -> int | None:
    """The last HH:59:59 report time at or before the newest usable close."""
    row = usable(candles).agg(F.max("close_time_ms").alias("m")).collect()[0]
    if row["m"] is None:
        return None
    hour = (int(row["m"]) + LEADERBOARD_OFFSET_MS) // HOUR_MS * HOUR_MS
    return hour - LEADERBOARD_OFFSET_MS


def spike_times(candles: DataFrame) -> DataFrame:
    """``as_of_ms`` for every distinct usable close time (one tick each)."""
    return (usable(candles).select(spike_time_of(F.col("close_time_ms")).alias("as_of_ms"))
            .distinct())


def leaderboard_times(candles: DataFrame) -> DataFrame:
    """Every HH:59:59 report time ``t`` with min(close) < t <= max(close).

    Built with ``sequence`` over the one-row bounds, so the list of hours is
    made by Spark and grows with the span of the data.
    """
    bounds = usable(candles).agg(F.min("close_time_ms").alias("lo"), F.max("close_time_ms").alias("hi"))
    first = (F.floor((F.col("lo") + F.lit(LEADERBOARD_OFFSET_MS)) / F.lit(HOUR_MS)) + 1) * F.lit(HOUR_MS)
    last = F.floor((F.col("hi") + F.lit(LEADERBOARD_OFFSET_MS)) / F.lit(HOUR_MS)) * F.lit(HOUR_MS)
    hours = bounds.where(F.col("lo").isNotNull() & (first <= last)).select(
        F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(HOUR_MS).cast("long")))
        .alias("hour"))
    return hours.select((F.col("hour") - F.lit(LEADERBOARD_OFFSET_MS)).alias("as_of_ms"))
