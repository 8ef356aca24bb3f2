"""The last price known at a time, and what followed past alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import candles as ops
from candlewick.plans.backtest import DAY_MS, HOUR_MS, candidates_by_lookback
from candlewick.session import reliable

# The spike report looks at a candle 5 s after it closes, 185 s after it opens.
ALERT_DELAY_MS = 185_000
# Settings of the spike report that are compared.
LOOKBACKS_S, THRESHOLDS = (3600, 9000, 86_400), (0, 1, 2, 3, 4, 5, 6)


def prices_at(candles: DataFrame, moments: DataFrame) -> DataFrame:
    """``name, at_ms, close, close_time_ms``: the newest close known at each moment (name, at_ms).

    Known is what closed before ``at_ms``; of several closes at one time the
    greatest counts. Moments without any get NULL, and each is returned once.

    Moments meet the closes of their own day. Where that day has none before
    them, the symbol's last close of an earlier day follows from one row a day,
    so no task needs all closes of a symbol.
    """
    closes = (ops.usable(candles).where(ops.is_finite("close")).groupBy("name", "close_time_ms").agg(F.max("close").alias("close"))
              .select("name", F.col("close_time_ms").alias("t"), F.struct("close_time_ms", "close").alias("price")))
    asked = moments.select("name", F.col("at_ms").alias("t")).distinct().withColumn("price", F.lit(None).cast(closes.schema["price"].dataType))
    day = F.floor(F.col("t") / DAY_MS)

    # A moment sorts before a close of the same time, which it does not know yet.
    within = Window.partitionBy("name", "day").orderBy("t", F.col("price").isNotNull())
    rows = closes.unionByName(asked).withColumn("day", day)
    found = rows.withColumn("known", F.last("price", ignorenulls=True).over(within)).where("price is null")

    ends = closes.groupBy("name", day.alias("day")).agg(F.max_by("price", "t").alias("end"))
    days = ends.unionByName(asked.select("name", day.alias("day")).distinct().withColumn("end", F.lit(None).cast(ends.schema["end"].dataType)))
    days = days.groupBy("name", "day").agg(F.max("end").alias("end"))
    before = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("name", "day", F.last("end", ignorenulls=True).over(before).alias("earlier"))
    price = F.coalesce("known", "earlier")
    return found.join(earlier, ["name", "day"]).select(
        "name", F.col("t").alias("at_ms"), price["close"].alias("close"), price["close_time_ms"].alias("close_time_ms"))


def fresh_alerts(alerts: DataFrame) -> DataFrame:
    """Distinct alerts on the candle that had just closed, without repeats of old ones."""
    return alerts.where(F.col("as_of_ms") == F.col("open_time_ms") + ALERT_DELAY_MS).select(
        "as_of_ms", "name", "open_time_ms").distinct()


def outcomes(candles: DataFrame, alerts: DataFrame, last_ms: int) -> DataFrame:
    """``alerts`` (as_of_ms, name and more) with the price at each and its change one hour and 24 hours later.

    Changes are fractions, NULL where the later time lies after ``last_ms`` or
    the alert's own price is absent or 0.
    """
    later = {"price": 0, "after_1h": HOUR_MS, "after_24h": DAY_MS}
    moments = alerts.select("name", F.explode(F.array(*[F.col("as_of_ms") + ms for ms in later.values()])).alias("at_ms"))
    known = prices_at(candles, moments.where(F.col("at_ms") <= F.lit(last_ms)))
    asked = alerts.select("*", F.inline(F.array(*[
        F.struct(F.lit(column).alias("column"), (F.col("as_of_ms") + ms).alias("at_ms")) for column, ms in later.items()])))
    wide = asked.join(known, ["name", "at_ms"], "left").groupBy(*alerts.columns).agg(
        *[F.max(F.when(F.col("column") == column, F.col("close"))).alias(column) for column in later])
    base = F.when(F.col("price") != 0, F.col("price"))
    return wide.select(*alerts.columns, "price", (F.col("after_1h") / base - 1).alias("change_1h"),
                       (F.col("after_24h") / base - 1).alias("change_24h"))


def tuning(candles: DataFrame, report_times: DataFrame, last_ms: int) -> DataFrame:
    """One row per lookback and threshold: number of alerts on just-closed candles and the mean changes that followed.

    All lookbacks are evaluated in one pass. A candle keeps one row, with the
    number of thresholds that it passes at each lookback, until prices are known.
    """
    rows = candidates_by_lookback(candles, reliable(report_times), list(LOOKBACKS_S), k=float(min(THRESHOLDS)), delay_ms=ALERT_DELAY_MS)
    passed = F.size(F.filter(F.lit(list(THRESHOLDS)), lambda k: F.col("volume") > F.col("avg_vol") + k.cast("double") * F.col("stddev_vol")))
    alerts = reliable(rows.withColumn("passed", passed).groupBy("as_of_ms", "name", "open_time_ms").agg(
        *[F.max(F.when(F.col("lookback_s") == s, F.col("passed"))).alias(f"passed_{s}") for s in LOOKBACKS_S]))
    by_lookback = F.inline(F.array(*[F.struct(F.lit(s).cast("long").alias("lookback_s"), F.col(f"passed_{s}").alias("passed"))
                                     for s in LOOKBACKS_S]))
    columns = {"1h": F.col("change_1h"), "24h": F.col("change_24h")}
    # A volume above one threshold is above all smaller ones.
    sums = outcomes(candles, alerts, last_ms).select("change_1h", "change_24h", by_lookback).where("passed > 0").withColumn(
        "k", F.explode(F.slice(F.lit(sorted(THRESHOLDS)), F.lit(1), F.col("passed")))).groupBy("lookback_s", "k").agg(
        F.count("*").alias("n_alerts"), *[total for label, change in columns.items() for total in (
            F.count(change).alias(f"n_{label}"), F.avg(change).alias(f"mean_change_{label}"),
            F.avg(F.abs(change)).alias(f"mean_abs_change_{label}"))])
    settings = candles.sparkSession.range(1).select(F.explode(F.lit(list(LOOKBACKS_S)).cast("array<bigint>")).alias("lookback_s")).select(
        "lookback_s", F.explode(F.lit(list(THRESHOLDS))).alias("k"))
    return settings.join(sums, ["lookback_s", "k"], "left").fillna(0, ["n_alerts", "n_1h", "n_24h"])


def venue_gaps(contracts: DataFrame, candles: DataFrame, suffix: str = "-PERP", quote: str = "USDT") -> DataFrame:
    """Contracts (snapshot_hour, snapshot_ms, name, last) against the newest close of the same coin's candles.

    ``gap`` is a fraction of that close, NULL where either price is 0;
    ``age_ms`` tells how old the close was. Contracts without candles are left out.
    """
    coin = F.col("name").substr(F.lit(1), F.length("name") - len(suffix))
    matched = contracts.where(F.col("name").endswith(suffix)).withColumn("symbol", F.concat(coin, F.lit(quote)))
    known = prices_at(candles, matched.select(F.col("symbol").alias("name"), F.col("snapshot_ms").alias("at_ms"))).where(
        "close is not null").select(F.col("name").alias("symbol"), F.col("at_ms").alias("snapshot_ms"),
                                    F.col("close").alias("candle_close"), "close_time_ms")
    gap = F.when((F.col("last") != 0) & (F.col("candle_close") != 0), F.col("last") / F.col("candle_close") - 1)
    return matched.join(known, ["symbol", "snapshot_ms"]).select(
        "snapshot_hour", "name", "last", "candle_close", (F.col("snapshot_ms") - F.col("close_time_ms")).alias("age_ms"), gap.alias("gap"))
