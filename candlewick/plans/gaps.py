"""Stretches of candles that are missing from the store, and the landed ones that fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_MS = 180_000


def slots(rows: DataFrame) -> DataFrame:
    """Distinct name and open time on the 3-minute grid."""
    return rows.where(F.col("open_time_ms") % SLOT_MS == 0).select("name", "open_time_ms").distinct()


def candle_gaps(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per unbroken run of slots missing between a name's first and last stored candle.

    Output: ``name, gap_start_ms, gap_end_ms, n_missing`` and ``n_recovered``,
    the number of them that ``landed`` candles hold. Copies go before the slots
    of a name meet, and missing slots are never listed, so a task holds at most
    480 short rows for each day that a symbol has traded.
    """
    every = slots(stored).withColumn("extra", F.lit(0)).unionByName(slots(landed).withColumn("extra", F.lit(1)))
    every = every.groupBy("name", "open_time_ms").agg(F.min("extra").alias("extra"))
    along = Window.partitionBy("name").orderBy("open_time_ms")
    ends = every.withColumn("extras", F.sum("extra").over(along)).where("extra = 0").select(
        "name", "open_time_ms", "extras", F.lag("open_time_ms").over(along).alias("before"),
        F.lag("extras").over(along).alias("extras_before"))
    missing = (F.col("open_time_ms") - F.col("before")) / SLOT_MS - 1
    return ends.where(F.col("open_time_ms") - F.col("before") > SLOT_MS).select(
        "name", (F.col("before") + SLOT_MS).alias("gap_start_ms"), (F.col("open_time_ms") - SLOT_MS).alias("gap_end_ms"),
        missing.cast("long").alias("n_missing"), (F.col("extras") - F.col("extras_before")).alias("n_recovered"))


def fillers(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """The landed candles on the grid between a name's first and last stored slot."""
    spans = slots(stored).groupBy("name").agg(F.min("open_time_ms").alias("_first"), F.max("open_time_ms").alias("_last"))
    return landed.where(F.col("open_time_ms") % SLOT_MS == 0).join(spans, "name").where(
        "open_time_ms > _first and open_time_ms < _last").drop("_first", "_last")
