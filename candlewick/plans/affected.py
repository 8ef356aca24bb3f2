"""Which reports a changed candle can change.

A candle closed at ``c`` is in the windows of the reports from ``c`` on, for
one lookback. The spike report also looks at the shared latest set: while the
candle's open time is the newest of any symbol, every symbol's candle at that
time is judged. Only reports in one of these spans need another evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import candles as ops
from candlewick.operators.joins import KeySet
from candlewick.plans.backtest import DAY_MS, HOUR_MS, latest_intervals
from candlewick.session import reliable


def window_spans(changed: DataFrame, lookback_s: int) -> DataFrame:
    """``(a, b)``: the candles of ``changed`` are in the window of reports at a < t <= b."""
    last = (F.floor(F.col("close_time_ms") / 1000) + F.lit(lookback_s)) * 1000 - 1
    return changed.select(F.col("close_time_ms").alias("a"), last.cast("long").alias("b")).distinct()


def latest_spans(changed: DataFrame, candles: DataFrame, daily: DataFrame) -> DataFrame:
    """``(a, b)``: an open time of ``changed`` is in the shared latest set at a < t <= b.

    ``candles`` is the whole store with the changed rows, ``daily`` its summary
    by symbol and day. For each symbol with a candle at such an open time, the
    summary tells the first day with a newer one; only those days are read.
    """
    opens = KeySet.of(changed, "open_time_ms")
    rows = ops.usable(candles)
    found = opens.filter(rows, "open_time_ms", keep=True).groupBy("name", "open_time_ms").agg(
        F.min("close_time_ms").alias("close_time_ms"))
    asked = found.select("name", F.col("open_time_ms").alias("asked"))
    first_days = reliable(_first_newer_days(asked, daily))
    days = [r[0] for r in first_days.select("close_day").distinct().collect()]
    day = F.floor(F.col("close_time_ms") / DAY_MS).alias("close_day")
    # The bound on the open time is known already; it passes below aggregates by candle.
    newer = rows.where(ops.in_periods("close_time_ms", days, DAY_MS) & (F.col("open_time_ms") > F.lit(opens.lowest)))
    successors = newer.select("name", day, "open_time_ms", "close_time_ms").join(
        first_days.select("name", "close_day").distinct(), ["name", "close_day"], "left_semi").drop("close_day")
    since = changed.groupBy("open_time_ms").agg(F.min("close_time_ms").alias("since"))
    return (latest_intervals(found.unionByName(successors)).join(since, "open_time_ms")
            .select(F.greatest("a", "since").alias("a"), "b").where("a < b").distinct())


def _first_newer_days(asked: DataFrame, daily: DataFrame) -> DataFrame:
    """``name, asked, close_day``: the first day on which the name has a candle that opened after ``asked``."""
    past = Window.partitionBy("name").orderBy("close_day").rowsBetween(Window.unboundedPreceding, -1)
    rising = daily.withColumn("top", F.max("newest_open").over(past)).where("top is null or newest_open > top")
    rows = rising.select("name", F.col("newest_open").alias("asked"), "close_day").unionByName(
        asked.withColumn("close_day", F.lit(None).cast("long")))
    # From the newest down, the last day passed has the next greater open time.
    newer = Window.partitionBy("name").orderBy(F.col("asked").desc(), F.col("close_day").asc_nulls_first())
    return rows.select("name", "asked", F.col("close_day").isNull().alias("is_asked"),
                       F.last("close_day", ignorenulls=True).over(newer).alias("close_day")).where(
        "is_asked and close_day is not null").drop("is_asked")


def times_in(times: DataFrame, spans: DataFrame) -> DataFrame:
    """The distinct ``as_of_ms`` of ``times`` that lie in one of the spans."""
    bounds = times.agg(F.min("as_of_ms"), F.max("as_of_ms")).first()
    if bounds[0] is None:
        return times.select("as_of_ms")
    inside = spans.select(F.greatest("a", F.lit(bounds[0] - 1)).alias("a"), F.least("b", F.lit(bounds[1])).alias("b")).where("a < b")
    hour = F.explode(F.sequence(F.floor((F.col("a") + 1) / HOUR_MS), F.floor(F.col("b") / HOUR_MS))).alias("hour")
    # Per hour the spans are few; those that cover it alike are one.
    hours = inside.select("a", "b", hour).select(
        "hour", F.greatest("a", F.col("hour") * HOUR_MS - 1).alias("a"), F.least("b", (F.col("hour") + 1) * HOUR_MS - 1).alias("b"))
    asked = times.select("as_of_ms", F.floor(F.col("as_of_ms") / HOUR_MS).alias("hour")).distinct()
    return asked.join(hours.distinct(), "hour").where("as_of_ms > a and as_of_ms <= b").select("as_of_ms").distinct()
