"""Builders for small hand-made tables used across tests."""

from __future__ import annotations

import json

from candlewick import schemas

T0 = 1706745600000  # 2024-02-01 00:00:00 UTC
CANDLE_MS = 180_000
MILLION = 1_000_000.0


def open_ms(age: int) -> int:
    """Open time of the candle ``age`` slots before the newest (age 0)."""
    return T0 - (age + 1) * CANDLE_MS


def close_ms(age: int) -> int:
    return T0 - age * CANDLE_MS - 1


def candle(name: str, age: int, volume: float, close: float = 1.0, row_id: int | None = None):
    """One stored candle row ``(id, name, open_time_ms, ..., close_time_ms)``."""
    price = float(close)
    return (row_id, name, open_ms(age), price, price, price, price, float(volume), close_ms(age))


def candles_df(spark, rows):
    def as_float(v):
        return None if v is None else float(v)
    numbered = [(i + 1 if r[0] is None else r[0], r[1], r[2], *[as_float(v) for v in r[3:8]], r[8])
                for i, r in enumerate(rows)]
    return spark.createDataFrame(numbered, schemas.STORED_CANDLES)


def kline(open_time: int, close_time: int, volume: str, price: str = "1.0") -> list:
    """A 12-slot kline element; slot 5 differs from slot 7 on purpose."""
    return [open_time, price, price, price, price, "1", close_time, volume, 3, "0", "0", "0"]


def kline_payload(elements) -> str:
    return json.dumps(elements)
