"""Which stored candles later reports still read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators import candles as ops
from candlewick.operators.joins import KeySet, broadcast_if_bounded
from candlewick.plans.backtest import DAY_MS

# One day of reports, each with its trailing day of candles.
KEPT_MS = 2 * DAY_MS


@dataclass
class Retention:
    """The candles to keep: all from ``cutoff`` on, and the older ones that stay the newest of their symbol."""

    cutoff: int
    latest: DataFrame
    closes: DataFrame

    @classmethod
    def of(cls, candles: DataFrame, kept_ms: int = KEPT_MS) -> Retention | None:
        """What reports of the last day need; None without usable candles.

        Before the cutoff these are the candles in the shared latest set, which
        the spike report goes on judging, and each name's last closed ones.
        """
        newest = ops.usable(candles).agg(F.max("close_time_ms")).first()[0]
        if newest is None:
            return None
        cutoff = newest + 1 - kept_ms
        older = ops.closed_before(candles, cutoff)
        closes = older.groupBy(F.col("name").alias("_name")).agg(F.max("close_time_ms").alias("_close"))
        latest = KeySet.of(ops.latest_open_time(older), "latest_open_ms").frame
        return cls(cutoff, latest.withColumnRenamed("_key", "_open"), broadcast_if_bounded(closes))

    def marked(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a column ``kept``."""
        both = rows.join(self.latest, F.col("open_time_ms") == F.col("_open"), "left").join(
            self.closes, F.col("name") == F.col("_name"), "left")
        finite: Column = ops.is_finite("volume") & F.col("open_time_ms").isNotNull()
        last = F.col("_open").isNotNull() | (F.col("close_time_ms") == F.col("_close"))
        kept = F.coalesce((F.col("close_time_ms") >= F.lit(self.cutoff)) | (finite & F.col("close_time_ms").isNotNull() & last), F.lit(False))
        return both.select(*rows.columns, kept.alias("kept"))
