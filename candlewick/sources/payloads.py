"""Decoding landed API responses with ``from_json`` under fixed schemas.

A response that is not the expected shape (an error object, ``[]`` where a
list of candles is expected, truncated JSON) decodes to NULL and yields no
rows; decoding never raises. JSON keys match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas

KLINE_COLUMNS = ["response_id", "symbol", "fetched_ms", "candle_limit"]


# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A string, or a number outside of strings. Possessive, so that long bodies need no deep stack.
_STRING_OR_NUMBER = (r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
                     r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)")


def whole_json(schema: T.DataType, numbers_as_sent: bool = False) -> Column:
    """The ``payload`` under ``schema``, NULL unless all of its text is one JSON value of that kind.

    The parser stops after the first value, so the payload is made a field of
    an object. It also has to be the only element of an array: a text that
    closes or extends the one does not fit the other. ``numbers_as_sent`` is
    for bodies read as text: it puts numbers into quotes first, because the
    parser would rewrite ``1.50`` and ``1e3``.
    """
    payload = F.col("payload")
    text = F.regexp_replace(payload, F.lit(_STRING_OR_NUMBER), F.lit('"$1$2"')) if numbers_as_sent else payload
    around = F.concat(F.lit('{"body":'), text, F.lit("}"))
    body = F.from_json(around, T.StructType([T.StructField("body", schema)]), STRICT).getField("body")
    return F.when(F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1, body)


def newest_readable(responses: DataFrame, readable, span_ms: int) -> int | None:
    """Start of the newest hour or day (``span_ms``) with a response that ``readable`` keeps.

    Only the newest span is decoded; older ones follow while none of its
    responses can be read.
    """
    older = responses
    while (newest := older.agg(F.max("fetched_ms")).first()[0]) is not None:
        start = newest // span_ms * span_ms
        if not readable(older.where(F.col("fetched_ms") >= F.lit(start))).isEmpty():
            return start
        older = responses.where(F.col("fetched_ms") < F.lit(start))
    return None


def kline_elements() -> Column:
    """The candles of a kline response; NULL unless it is an array of arrays."""
    # A filter on the decoded body, also one that the planner infers for a plain
    # explode, would parse each body again; here it is parsed once.
    return F.get(F.filter(F.array(whole_json(schemas.KLINE_BODY, numbers_as_sent=True)),
                          lambda elements: F.forall(elements, lambda element: element.isNotNull())), F.lit(0))


def decode_klines(payloads: DataFrame) -> DataFrame:
    """One row per element of each kline response.

    Output: ``response_id, symbol, fetched_ms, candle_limit, pos, size, slots``
    where ``slots`` holds the element's items as text (numbers as their JSON
    text), ``pos`` is 0-based and ``size`` counts the response's elements. The
    symbol is the one requested, never read from the payload.
    """
    return (payloads.select(*KLINE_COLUMNS, kline_elements().alias("_body"))
            .select(*KLINE_COLUMNS, F.size("_body").alias("size"), F.posexplode_outer("_body").alias("pos", "slots"))
            .where(F.col("pos").isNotNull()).select(*KLINE_COLUMNS, "pos", "size", "slots"))


def is_object() -> Column:
    """Whether the whole payload is one JSON object, whatever its fields."""
    return whole_json(T.MapType(T.StringType(), T.StringType())).isNotNull()


def symbols_array() -> F.Column:
    return whole_json(schemas.SYMBOLS_BODY).getField("symbols")


def listing_responses(exchange_info: DataFrame) -> DataFrame:
    """Listing responses that decode to an object with a ``symbols`` array.

    Output: ``response_id, fetched_ms, symbols`` (array of ``struct<symbol>``).
    """
    return (exchange_info.select("response_id", "fetched_ms", symbols_array().alias("symbols"))
            .where(F.col("symbols").isNotNull()))


def decode_symbols(exchange_info: DataFrame) -> DataFrame:
    """One row per listed symbol: ``response_id, fetched_ms, pos, symbol``."""
    return (listing_responses(exchange_info)
            .select("response_id", "fetched_ms", F.posexplode("symbols").alias("pos", "s"))
            .select("response_id", "fetched_ms", "pos", F.col("s.symbol").alias("symbol")))


def snapshot_elements() -> Column:
    """The contracts of a futures-list response; NULL unless it has a ``result`` array (``success`` unchecked).

    An element that is no object has only NULL fields; the response is then
    decoded element by element.
    """
    element = schemas.SNAPSHOT_BODY["result"].dataType.elementType
    texts = whole_json(T.StructType([T.StructField("result", T.ArrayType(T.StringType()))])).getField("result")
    return F.coalesce(whole_json(schemas.SNAPSHOT_BODY).getField("result"),
                      F.transform(texts, lambda text: F.from_json(text, element)))


def snapshot_responses(futures_snapshots: DataFrame) -> DataFrame:
    """Futures-list responses that can be read: ``response_id, fetched_ms, result``."""
    return (futures_snapshots.select("response_id", "fetched_ms", snapshot_elements().alias("result"))
            .where(F.col("result").isNotNull()))


def decode_snapshot(futures_snapshots: DataFrame) -> DataFrame:
    """One row per contract: ``response_id, snapshot_ms, pos`` and the twelve fields."""
    exploded = snapshot_responses(futures_snapshots).select(
        "response_id", F.col("fetched_ms").alias("snapshot_ms"),
        F.posexplode("result").alias("pos", "e"))
    return exploded.select("response_id", "snapshot_ms", "pos",
                           *[F.col(f"e.{c}").alias(c) for c in schemas.SNAPSHOT_ELEMENT_COLUMNS])


def perpetual_elements(futures_snapshots: DataFrame) -> DataFrame:
    """Perpetual contracts with both their position and their perpetual rank.

    The perpetual filter runs on the array inside each response, so the
    1-based rank among a response's perpetual elements (``id``) comes from
    ``posexplode`` with no shuffle. Output: ``response_id, snapshot_ms, pos,
    id`` and the twelve fields, NULL where absent.
    """
    indexed = F.transform(F.col("result"), lambda e, i: F.struct(e.alias("e"), i.alias("i")))
    perpetual = F.filter(indexed, lambda x: F.coalesce(x.getField("e").getField("perpetual"), F.lit(False)))
    exploded = snapshot_responses(futures_snapshots).select(
        "response_id", F.col("fetched_ms").alias("snapshot_ms"),
        F.posexplode(perpetual).alias("_rank", "x"))
    return exploded.select(
        "response_id", "snapshot_ms", F.col("x.i").alias("pos"),
        (F.col("_rank") + 1).cast("long").alias("id"),
        *[F.col(f"x.e.{c}").alias(c) for c in schemas.SNAPSHOT_ELEMENT_COLUMNS])
