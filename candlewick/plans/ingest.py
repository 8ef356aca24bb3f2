"""Ingest plans: landed kline responses to stored candles.

Start-up backfill: list the venue's USDT symbols, keep the backfill responses
of those symbols, decode their closed candles, split off rejects, and
replace the stored candle table. Tick ingest appends the just-closed candle
of each tick response (see ``candlewick.streaming.ticks``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import klines, symbols
from candlewick.operators.joins import broadcast_if_bounded
from candlewick.sources import payloads, tables
from candlewick.session import reliable


def typed_closed_elements(kline_payloads: DataFrame, candle_limit: int | None = None,
                          keep_last: int | None = None) -> DataFrame:
    """Closed elements as typed candles with ``reason`` (NULL when valid).

    Columns: ``response_id, pos, fetched_ms`` and the candle columns.
    """
    wanted = kline_payloads
    if candle_limit is not None:
        wanted = wanted.where(F.col("candle_limit") == F.lit(int(candle_limit)))
    elements = klines.closed_elements(payloads.decode_klines(wanted), candle_limit)
    if keep_last is not None:
        elements = klines.keep_last_closed(elements, keep_last)
    typed = klines.project_candle(elements, keep=["response_id", "pos", "fetched_ms"])
    return klines.classify(typed)


def backfill_candles(exchange_info: DataFrame, kline_payloads: DataFrame,
                     limit: int = klines.BACKFILL_LIMIT) -> DataFrame:
    """Valid closed candles of the universe's backfill responses.

    The universe has one row per listed symbol, so it is broadcast after a
    size check and the payloads are filtered without a shuffle.
    """
    universe = broadcast_if_bounded(symbols.symbol_universe(exchange_info))
    wanted = kline_payloads.where(F.col("candle_limit") == F.lit(int(limit))) \
        .join(universe, kline_payloads["symbol"] == universe["symbol"], "left_semi")
    typed = typed_closed_elements(wanted, None, limit)
    return typed


@dataclass
class BackfillResult:
    universe_root: str
    candles_root: str
    rejects_root: str


def run_startup_backfill(exchange_info: DataFrame, kline_payloads: DataFrame, root: str,
                         limit: int = klines.BACKFILL_LIMIT) -> BackfillResult:
    """Write the universe list, replace the candle table and store rejects.

    The decoded elements are written once to the rejects and candle tables
    from one checkpointed frame, so the payload JSON is parsed a single time.
    """
    spark = exchange_info.sparkSession
    universe = symbols.symbol_universe(exchange_info)
    universe_root = f"{root}/symbols"
    tables.write_lines(universe, "symbol", universe_root)
    listed = broadcast_if_bounded(tables.read_lines(spark, universe_root, "symbol"))
    wanted = kline_payloads.where(F.col("candle_limit") == F.lit(int(limit))) \
        .join(listed, kline_payloads["symbol"] == listed["symbol"], "left_semi")
    typed = reliable(typed_closed_elements(wanted, None, limit))
    rejects_root = f"{root}/rejects"
    tables.replace_table(klines.rejects(typed), rejects_root, schemas.REJECTS)
    candles_root = f"{root}/candles"
    tables.replace_candles(klines.valid_candles(typed).select(*schemas.CANDLE_COLUMNS), candles_root)
    return BackfillResult(universe_root, candles_root, rejects_root)


def tick_candles(kline_payloads: DataFrame) -> DataFrame:
    """Typed closed candles of tick responses (``candle_limit`` 1), with reasons."""
    return typed_closed_elements(kline_payloads, klines.TICK_LIMIT)
