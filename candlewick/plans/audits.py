"""Audits of what the monitoring jobs fetched and sent: failures that the jobs themselves pass over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.plans.backtest import DAY_MS
from candlewick.sources import payloads

# Scheduled reports: due every so many ms, shifted by so many.
SCHEDULES = {"volume_spikes": (180_000, 5_000), "top_volume_24h": (3_600_000, -1_000)}


def _day(ms: Column) -> Column:
    """The UTC date of an epoch time in ms, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


def _by_report(position: int) -> Column:
    return F.coalesce(*[F.when(F.col("report") == name, F.lit(values[position])) for name, values in SCHEDULES.items()]).cast("long")


def delivery_audit(log: DataFrame) -> DataFrame:
    """Per scheduled report and UTC day: how many messages were due, missing, resent, changed or lost.

    ``log`` has one row per write, numbered by ``message_id``; the writer's
    clock does not matter. A report is audited from its first to its last due
    time with a message, so days without any message are included. A message
    was changed if its last text differs from its first, and lost if the last
    text is NULL.
    """
    on_time = F.pmod(F.col("as_of_ms") - _by_report(1), _by_report(0)) == 0
    sent = log.where(F.col("report").isin(*SCHEDULES) & on_time).groupBy("report", "as_of_ms").agg(
        F.count("*").alias("writes"), F.min_by(F.struct("text"), "message_id").alias("first"),
        F.max_by(F.struct("text"), "message_id").alias("last"))
    days = sent.groupBy("report", F.floor(F.col("as_of_ms") / DAY_MS).alias("n")).agg(
        F.count("*").alias("n_sent"), F.count_if(F.col("writes") > 1).alias("n_resent"),
        F.count_if(~F.col("first.text").eqNullSafe(F.col("last.text"))).alias("n_changed"),
        F.count_if(F.col("last.text").isNull()).alias("n_lost"), F.min("as_of_ms").alias("lo"), F.max("as_of_ms").alias("hi"))
    # Due times are counted, not listed: those up to a time t are (t - shift) div every.
    spans = days.groupBy("report").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    every_day = spans.select("report", "lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") / DAY_MS), F.floor(F.col("hi") / DAY_MS))).alias("n"))

    def up_to(ms: Column) -> Column:
        return F.floor((ms - _by_report(1)) / _by_report(0))

    due = every_day.select("report", "n", (up_to(F.least("hi", (F.col("n") + 1) * DAY_MS - 1))
                                           - up_to(F.greatest("lo", F.col("n") * DAY_MS) - 1)).alias("n_due"))
    counts = due.join(days.drop("lo", "hi"), ["report", "n"], "left").fillna(0)
    return counts.select("report", _day(F.col("n") * DAY_MS).alias("day"), "n_due", (F.col("n_due") - F.col("n_sent")).alias("n_missing"),
                         "n_resent", "n_changed", "n_lost")


def _outcomes(source: str, responses: DataFrame, elements: Column, enough: int) -> DataFrame:
    """Classified responses of one table; ``elements`` is the decoded list, NULL where the body does not count."""
    outcome = (F.when(F.size(elements) >= enough, "ok").when(elements.isNotNull(), "empty")
               .when(payloads.is_object(), "error").otherwise("broken"))
    # Equal responses are counted first, so each body is parsed once and copies do not meet in one task.
    same = [c for c in responses.columns if c != "response_id"]
    distinct = responses.groupBy(*same).agg(F.count("*").alias("copies"))
    return distinct.select(F.lit(source).alias("source"), _day(F.col("fetched_ms")).alias("day"), outcome.alias("outcome"), "copies")


def response_audit(kline_payloads: DataFrame, exchange_info: DataFrame, futures_snapshots: DataFrame) -> DataFrame:
    """Per source, UTC day and outcome: how many responses landed, and how many of them had landed before.

    A response is ``ok`` if the jobs find something in it, ``empty`` if it is
    well formed without data, ``error`` if it is another JSON object, else
    ``broken``. It had landed before if one with a smaller number is equal.
    """
    every = (_outcomes("kline_payloads", kline_payloads, payloads.kline_elements(), 2)
             .unionByName(_outcomes("exchange_info", exchange_info, payloads.symbols_array(), 1))
             .unionByName(_outcomes("futures_snapshots", futures_snapshots, payloads.snapshot_elements(), 1)))
    return every.groupBy("source", "day", "outcome").agg(
        F.sum("copies").alias("n_responses"), F.sum(F.col("copies") - 1).alias("n_repeated"))
