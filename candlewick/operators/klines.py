"""From decoded kline elements to typed candles, with rejects split off.

Slots of one element: 0 open time, 1-4 open/high/low/close, 5 base volume
(unused), 6 close time, 7 quote volume (stored as ``volume``), 8-11 unused.
The last element of every response is the candle still forming and is
dropped by position alone; no clock is consulted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators.candles import is_finite

# Slot index of each typed candle column, and its type.
SLOTS = [
    ("open_time_ms", 0, "bigint"),
    ("open", 1, "double"),
    ("high", 2, "double"),
    ("low", 3, "double"),
    ("close", 4, "double"),
    ("close_time_ms", 6, "bigint"),
    ("volume", 7, "double"),
]
BACKFILL_LIMIT = 498
TICK_LIMIT = 1


def drop_forming_candle(elements: DataFrame) -> DataFrame:
    """Keep every element but the last of its response."""
    return elements.where(F.col("pos") < F.col("size") - 1)


def keep_last_closed(elements: DataFrame, limit: int) -> DataFrame:
    """Of the closed elements of each response, keep the newest ``limit``."""
    return elements.where(F.col("pos") >= F.col("size") - 1 - F.lit(int(limit)))


def typed_slots() -> list[Column]:
    """Typed candle columns from ``slots``: missing or unparseable is NULL."""
    return [F.get(F.col("slots"), idx).try_cast(kind).alias(name) for name, idx, kind in SLOTS]


def project_candle(elements: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed candle rows, named after the requested symbol; nothing dropped."""
    keep = keep if keep is not None else ["response_id", "pos"]
    return elements.select(*keep, F.col("symbol").alias("name"), *typed_slots()) \
        .select(*keep, *schemas.CANDLE_COLUMNS)


def reject_reason() -> Column:
    """Why a typed element cannot be stored, or NULL when it can."""
    prices_bad = ~(F.coalesce(is_finite("open"), F.lit(True))
                   & F.coalesce(is_finite("high"), F.lit(True))
                   & F.coalesce(is_finite("low"), F.lit(True))
                   & F.coalesce(is_finite("close"), F.lit(True)))
    return (F.when(F.col("open_time_ms").isNull(), F.lit("open_time"))
            .when(F.col("close_time_ms").isNull(), F.lit("close_time"))
            .when(F.col("volume").isNull() | ~is_finite("volume"), F.lit("volume"))
            .when(prices_bad, F.lit("price")))


def classify(typed: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a valid candle)."""
    return typed.withColumn("reason", reject_reason())


def valid_candles(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def rejects(classified: DataFrame, *more: Column) -> DataFrame:
    """Elements that cannot be stored, each with its reason and the further columns asked for."""
    return classified.where(F.col("reason").isNotNull()) \
        .select("response_id", "pos", F.col("name").alias("symbol"), "reason", *more)


def closed_elements(decoded: DataFrame, candle_limit: int | None = None) -> DataFrame:
    """Closed elements of responses asked with ``candle_limit`` (any when None)."""
    out = decoded if candle_limit is None else decoded.where(F.col("candle_limit") == F.lit(int(candle_limit)))
    return drop_forming_candle(out)
