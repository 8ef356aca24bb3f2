"""The symbol universe from landed listing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions.columns import int_pow
from candlewick.sources.payloads import decode_symbols, listing_responses, newest_readable, whole_json

# Quote asset of the symbols the kline jobs fetch; the test is a plain,
# case-sensitive suffix match with no check of status or contract type.
QUOTE = "USDT"
DAY_MS = 86_400_000


def quoted_in(symbol: F.Column, quote: str = QUOTE) -> F.Column:
    return symbol.endswith(F.lit(quote))


def filter_quote_suffix(symbols: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Rows whose ``symbol`` ends in ``quote``; NULL symbols are dropped."""
    return symbols.where(F.col("symbol").isNotNull() & quoted_in(F.col("symbol"), quote))


def symbol_count(exchange_info: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Per listing response: number of symbols and number quoted in ``quote``.

    Counted inside each response's array, so no explode or shuffle is needed.
    """
    listed = listing_responses(exchange_info)
    return listed.select(
        "response_id", "fetched_ms",
        F.size("symbols").cast("long").alias("n_symbols"),
        F.size(F.filter("symbols", lambda s: F.coalesce(quoted_in(s.getField("symbol"), quote), F.lit(False))))
        .cast("long").alias("n_usdt"))


def newest_listing_day(exchange_info: DataFrame) -> int | None:
    """Start (epoch ms) of the UTC day of the newest decodable listing."""
    return newest_readable(exchange_info, listing_responses, DAY_MS)


def symbol_universe(exchange_info: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Distinct symbols quoted in ``quote`` listed on the newest listing day."""
    day = newest_listing_day(exchange_info)
    spark = exchange_info.sparkSession
    if day is None:
        return schemas.empty_frame(spark, "symbol string")
    that_day = exchange_info.where((F.col("fetched_ms") >= F.lit(day)) & (F.col("fetched_ms") < F.lit(day + DAY_MS)))
    return filter_quote_suffix(decode_symbols(that_day), quote).select("symbol").distinct()


def price_scales(exchange_info: DataFrame) -> DataFrame:
    """Integer price and quantity scales of every listed symbol.

    A symbol quoted with ``pricePrecision`` decimals has ``10^pricePrecision``
    price units per quote unit, computed with the integer power; a missing
    precision gives NULL. Output: ``response_id, pos, symbol,
    price_precision, price_scale, quantity_scale``.
    """
    body = whole_json(schemas.SYMBOL_PRECISION_BODY).getField("symbols")
    listed = exchange_info.select("response_id", body.alias("symbols")).where(F.col("symbols").isNotNull())
    rows = listed.select("response_id", F.posexplode("symbols").alias("pos", "s"))
    return rows.select(
        "response_id", "pos", F.col("s.symbol").alias("symbol"),
        F.col("s.pricePrecision").alias("price_precision"),
        int_pow(F.lit(10), F.col("s.pricePrecision")).alias("price_scale"),
        int_pow(F.lit(10), F.col("s.quantityPrecision")).alias("quantity_scale"))
