"""Building blocks over the candle table.

A candle row is *usable* when its open time, close time and volume are
present and its volume is a finite number; every report works on usable
rows only. All time bounds are written as bare comparisons on the stored
epoch-millisecond columns so that they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.joins import KeySet, broadcast_if_bounded

INF = float("inf")

# Spike report defaults: 150-minute baseline, 3 standard deviations.
SPIKE_LOOKBACK_S = 9000
SPIKE_K = 3.0
# Leaderboard defaults: trailing day, ten symbols.
LEADERBOARD_LOOKBACK_S = 86400
LEADERBOARD_N = 10


def is_finite(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    # NaN sorts above +inf in Spark, so both bounds reject it.
    return (c > F.lit(-INF)) & (c < F.lit(INF))


def usable(candles: DataFrame) -> DataFrame:
    """Rows with open time, close time and a finite volume."""
    return candles.where(
        F.col("open_time_ms").isNotNull()
        & F.col("close_time_ms").isNotNull()
        & F.col("volume").isNotNull()
        & is_finite("volume"))


def closed_before(candles: DataFrame, as_of_ms: int) -> DataFrame:
    """Usable candles that closed before the report time (the set C)."""
    return usable(candles).where(F.col("close_time_ms") < F.lit(int(as_of_ms)))


def window_start_ms(as_of_ms: int, lookback_s: int) -> int:
    """Smallest close time inside the lookback, compared in whole seconds.

    A candle is inside when floor(close/1000) > floor(as_of/1000) - lookback,
    i.e. close >= (floor(as_of/1000) - lookback + 1) * 1000.
    """
    return (int(as_of_ms) // 1000 - int(lookback_s) + 1) * 1000


def window_start_col(as_of: Column, lookback_s: int) -> Column:
    """Column form of :func:`window_start_ms` for per-row report times."""
    return (F.floor(as_of / F.lit(1000)) - F.lit(int(lookback_s)) + 1) * F.lit(1000)


def in_window(candles: DataFrame, as_of_ms: int, lookback_s: int) -> DataFrame:
    """Keep candles whose close falls inside the lookback (no upper bound)."""
    lo = window_start_ms(as_of_ms, lookback_s)
    out = candles.where(F.col("close_time_ms") >= F.lit(lo))
    if "close_date" in candles.columns:
        # Partition pruning on stored tables; the close-time test stays exact.
        out = out.where(F.col("close_date") >= F.date_from_unix_date(F.lit(lo // 86_400_000)))
    return out


# Ranges that one filter compares with; further ones are joined across the narrowest gaps.
MAX_RANGES = 64


def in_periods(column: str, periods: list[int], width_ms: int) -> Column:
    """Whether an epoch-millisecond column lies in one of the numbered periods, as plain ranges that reach the scan.

    Period n covers ``[n * width_ms, (n + 1) * width_ms)``. With many scattered
    periods the ranges may also cover some between them.
    """
    numbers = sorted(set(periods))
    gaps = sorted((b - a for a, b in zip(numbers, numbers[1:], strict=False) if b - a > 1), reverse=True)
    widest = gaps[MAX_RANGES - 1] if len(gaps) >= MAX_RANGES else 1
    inside, first = F.lit(False), None
    for number, following in zip(numbers, [*numbers[1:], None], strict=False):
        first = number if first is None else first
        if following is None or following - number > widest:
            inside = inside | ((F.col(column) >= F.lit(first * width_ms)) & (F.col(column) < F.lit((number + 1) * width_ms)))
            first = None
    return inside


def trailing_window(candles: DataFrame, as_of_ms: int, lookback_s: int) -> DataFrame:
    """Usable candles closed before ``as_of_ms`` and within the lookback."""
    return in_window(closed_before(candles, as_of_ms), as_of_ms, lookback_s)


def latest_open_time(candles: DataFrame) -> DataFrame:
    """Newest open time per name: ``(name, latest_open_ms)``."""
    return (candles.groupBy("name")
            .agg(F.max("open_time_ms").alias("latest_open_ms")))


def latest_set(closed: DataFrame) -> KeySet:
    """The shared set L: every name's newest open time, shared by all names."""
    return KeySet.of(latest_open_time(closed), "latest_open_ms")


def latest_candles(closed: DataFrame, latest: KeySet | None = None) -> DataFrame:
    """Rows whose open time is the newest open time of any name."""
    latest = latest if latest is not None else latest_set(closed)
    return latest.filter(closed, "open_time_ms", keep=True)


def history_candles(closed: DataFrame, latest: KeySet | None = None) -> DataFrame:
    """Rows whose open time is not the newest open time of any name."""
    latest = latest if latest is not None else latest_set(closed)
    return latest.filter(closed, "open_time_ms", keep=False)


def volume_stats(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per-group volume baseline.

    ``avg_vol`` is the mean clamped into the group's [min, max] (it removes
    the rounding artefact where ten copies of one value average below it);
    ``stddev_vol`` is the population standard deviation, divisor n.
    """
    keys = keys or ["name"]
    return (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("volume").alias("_mean"),
                 F.min("volume").alias("_min"),
                 F.max("volume").alias("_max"),
                 F.stddev_pop("volume").alias("stddev_vol"))
            .select(*keys, "n",
                    F.least(F.greatest("_mean", "_min"), "_max").alias("avg_vol"),
                    "stddev_vol"))


def volume_baseline(closed: DataFrame, as_of_ms: int, lookback_s: int = SPIKE_LOOKBACK_S,
                    latest: KeySet | None = None) -> DataFrame:
    """Baseline per name over its non-latest candles of the lookback."""
    latest = latest if latest is not None else latest_set(closed)
    return volume_stats(history_candles(in_window(closed, as_of_ms, lookback_s), latest))


def join_baseline(candidates: DataFrame, baseline: DataFrame) -> DataFrame:
    """Attach each name's baseline to its candidate rows (inner join)."""
    small = broadcast_if_bounded(baseline.select("name", "avg_vol", "stddev_vol"))
    return candidates.join(small, "name", "inner")


def sigma_threshold(joined: DataFrame, k: float = SPIKE_K) -> DataFrame:
    """Strict one-sided test: volume > avg_vol + k * stddev_vol."""
    return joined.where(F.col("volume") > F.col("avg_vol") + F.lit(float(k)) * F.col("stddev_vol"))


def population_stddev(candles: DataFrame) -> DataFrame:
    """Population standard deviation of volume per name: ``(name, n, stddev_vol)``."""
    return (usable(candles).groupBy("name")
            .agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("volume").alias("stddev_vol")))


def volume_sum(candles: DataFrame) -> DataFrame:
    """Total volume and row count per name."""
    return (candles.groupBy("name")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("volume").alias("sum_volume")))


def per_close_time(candles: DataFrame) -> DataFrame:
    """``name, close_time_ms, volume, close, n``: one row per name and close time.

    Volumes are summed, rows counted, and of several closes the greatest
    non-null one is kept. With one close per close time, a name's newest close
    is a plain ``max_by``, which aggregates by hash, and the copies of a
    symbol stored many times are gone before its rows meet in one task.
    """
    return candles.groupBy("name", "close_time_ms").agg(
        F.sum("volume").alias("volume"), F.max("close").alias("close"), F.count(F.lit(1)).alias("n"))


def latest_close(candles: DataFrame) -> DataFrame:
    """``(name, close_time_ms, close)``: the close of the row with the greatest close time per name.

    Ties on close time take the greatest non-null close.
    """
    return per_close_time(candles).groupBy("name").agg(
        F.max_by("close", "close_time_ms").alias("close"), F.max("close_time_ms").alias("close_time_ms")).select(
        "name", "close_time_ms", "close")


def rank_rows(df: DataFrame, order: list[Column], n: int | None,
              partition: list[str] | None = None) -> DataFrame:
    """Number rows 1.. by ``order`` (ties broken by the caller's order list).

    Without ``partition`` this is a global top-n, planned as a single
    TakeOrderedAndProject; with it, a per-group limit.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        ranked = df.withColumn("rank", F.row_number().over(w))
        return ranked.where(F.col("rank") <= n) if n is not None else ranked
    top = df.orderBy(*order)
    if n is not None:
        top = top.limit(int(n))
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def candle_dedup(candles: DataFrame) -> DataFrame:
    """One row per (name, open_time_ms): the copy with the smallest id.

    Candles stored twice carry identical values under a new id. Ids are
    unique, so all columns come from the same copy. Partial aggregation per
    task keeps a heavily repeated symbol from gathering its copies in one place.
    """
    cols = [c for c in candles.columns if c not in ("id", "name", "open_time_ms")]
    return (candles.where(F.col("open_time_ms").isNotNull())
            .groupBy("name", "open_time_ms").agg(F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in cols])
            .select("id", "name", "open_time_ms", *cols))


RESAMPLED_MS = (900_000, 3_600_000, 86_400_000)


def resample(candles: DataFrame, intervals_ms: tuple[int, ...] = RESAMPLED_MS) -> DataFrame:
    """One row per name, interval and period that holds a candle, rolled up from distinct candles.

    Prices that are NULL, NaN or infinite are skipped.
    """
    def price(column: str) -> F.Column:
        return F.when(F.abs(column) < F.lit(float("inf")), F.col(column))

    rows = candles.withColumn("interval_ms", F.explode(F.array(*[F.lit(i).cast("long") for i in intervals_ms])))
    period = (F.floor(F.col("open_time_ms") / F.col("interval_ms")) * F.col("interval_ms")).cast("long")
    at = F.col("open_time_ms")
    return rows.groupBy("name", "interval_ms", period.alias("period_ms")).agg(
        F.min_by(price("open"), F.when(price("open").isNotNull(), at)).alias("open"), F.max(price("high")).alias("high"),
        F.min(price("low")).alias("low"), F.max_by(price("close"), F.when(price("close").isNotNull(), at)).alias("close"),
        F.sum("volume").alias("volume"), F.count("*").alias("n")).select(
        "name", "interval_ms", F.col("period_ms").alias("open_time_ms"), "open", "high", "low", "close", "volume",
        (F.col("period_ms") + F.col("interval_ms") - 1).alias("close_time_ms"), "n")
