"""Fixed schemas of the stored tables and of the landed JSON payloads.

Schemas are never inferred: every table is read and written under one of
these, so an empty table still has its columns and types.
"""

from pyspark.sql import types as T

# Stored candle table, one row per insert of a closed 3-minute candle.
CANDLE_FIELDS = [
    T.StructField("name", T.StringType()),
    T.StructField("open_time_ms", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time_ms", T.LongType()),
]
CANDLES = T.StructType(CANDLE_FIELDS)
CANDLE_COLUMNS = [f.name for f in CANDLE_FIELDS]

# The candle table as landed, with its insert-order row id.
STORED_CANDLES = T.StructType([T.StructField("id", T.LongType())] + CANDLE_FIELDS)
STORED_CANDLE_COLUMNS = [f.name for f in STORED_CANDLES.fields]

# Stored futures snapshot: one row per perpetual contract of a refresh.
SNAPSHOT = T.StructType([
    T.StructField("snapshot_ms", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("change_1h", T.DoubleType()),
    T.StructField("change_24h", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("oi", T.DoubleType()),
])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

# Landed responses.
KLINE_PAYLOADS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_ms", T.LongType()),
    T.StructField("candle_limit", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])
EXCHANGE_INFO = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_ms", T.LongType()),
    T.StructField("payload", T.StringType()),
])
FUTURES_SNAPSHOTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_ms", T.LongType()),
    T.StructField("payload", T.StringType()),
])

# Payload bodies. A kline response is an array of 12-slot positional
# arrays; numbers are kept as their text and typed later.
KLINE_BODY = T.ArrayType(T.ArrayType(T.StringType()))

SYMBOLS_BODY = T.StructType([
    T.StructField("symbols", T.ArrayType(T.StructType([
        T.StructField("symbol", T.StringType()),
    ]))),
])

# Listing elements with the precision fields used for price scales.
SYMBOL_PRECISION_BODY = T.StructType([
    T.StructField("symbols", T.ArrayType(T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("pricePrecision", T.LongType()),
        T.StructField("quantityPrecision", T.LongType()),
    ]))),
])

# The twelve fields of one futures-list element that the jobs read.
SNAPSHOT_ELEMENT_FIELDS = [
    T.StructField("name", T.StringType()),
    T.StructField("perpetual", T.BooleanType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("index", T.DoubleType()),
    T.StructField("mark", T.DoubleType()),
    T.StructField("change1h", T.DoubleType()),
    T.StructField("change24h", T.DoubleType()),
    T.StructField("changeBod", T.DoubleType()),
    T.StructField("volumeUsd24h", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("openInterest", T.DoubleType()),
    T.StructField("openInterestUsd", T.DoubleType()),
]
SNAPSHOT_ELEMENT_COLUMNS = [f.name for f in SNAPSHOT_ELEMENT_FIELDS]
SNAPSHOT_BODY = T.StructType([
    T.StructField("result", T.ArrayType(T.StructType(SNAPSHOT_ELEMENT_FIELDS))),
])

# Rejected kline elements, quarantined at ingest.
REJECTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Delivered messages.
OUTBOX = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("as_of_ms", T.LongType()),
    T.StructField("markdown", T.BooleanType()),
    T.StructField("text", T.StringType()),
])

# The append-only outbox as landed: one row per write.
OUTBOX_WRITES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("report", T.StringType()),
    T.StructField("as_of_ms", T.LongType()),
    T.StructField("written_ms", T.LongType()),
    T.StructField("markdown", T.BooleanType()),
    T.StructField("text", T.StringType()),
])


def empty_frame(spark, schema: T.StructType | str):
    """A DataFrame with no rows under ``schema``, planned on the JVM alone."""
    from pyspark.sql import functions as F
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
