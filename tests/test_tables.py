"""Stored tables: generations, appends, text lists and the outbox."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import candles as ops
from candlewick.sources import segments, tables
from helpers import T0, candle, candles_df


def fresh_root() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tables-"), "t")


def test_replace_keeps_only_the_new_rows_and_the_schema(spark):
    root = fresh_root()
    rows = candles_df(spark, [candle("AUSDT", 0, 1.0), candle("BUSDT", 1, 2.0)]).drop("id")
    tables.replace_candles(rows, root)
    tables.replace_candles(rows.where(F.col("name") == "BUSDT"), root)
    assert [r.name for r in tables.read_stored_candles(spark, root).collect()] == ["BUSDT"]
    tables.replace_candles(rows.where(F.lit(False)), root)
    empty = tables.read_stored_candles(spark, root)
    assert empty.count() == 0
    assert [f.name for f in empty.schema.fields][:8] == schemas.CANDLE_COLUMNS
    # Earlier generations stay in place: a refresh deletes nothing.
    assert len([d for d in os.listdir(root) if d.startswith("generation=")]) == 3


def test_append_adds_rows_and_missing_table_reads_empty(spark):
    root = fresh_root()
    assert tables.read_stored_candles(spark, root).count() == 0
    rows = candles_df(spark, [candle("AUSDT", 0, 1.0)]).drop("id")
    tables.append_candles(rows, root)
    tables.append_candles(rows, root)
    assert tables.read_stored_candles(spark, root).count() == 2


def test_lines_round_trip(spark):
    root = fresh_root()
    symbols = spark.createDataFrame([("AUSDT",), ("1000BUSDT",), ("CUSDT",)], "symbol string")
    tables.write_lines(symbols, "symbol", root)
    back = sorted(r.symbol for r in tables.read_lines(spark, root, "symbol").collect())
    assert back == ["1000BUSDT", "AUSDT", "CUSDT"]


def test_outbox_retry_leaves_one_message(spark):
    root = fresh_root()
    first = spark.createDataFrame([("spikes", 10, True, "old"), ("board", 10, True, "b")], schemas.OUTBOX)
    retry = spark.createDataFrame([("spikes", 10, True, "new")], schemas.OUTBOX)
    tables.deliver(first, root)
    tables.deliver(retry, root)
    got = sorted((r.report, r.as_of_ms, r.text) for r in tables.read_outbox(spark, root).collect())
    assert got == [("board", 10, "b"), ("spikes", 10, "new")]


def test_a_table_written_in_another_time_zone_keeps_its_rows(spark):
    root = fresh_root()
    rows = candles_df(spark, [candle("AUSDT", age, 1.0) for age in range(20)]).drop("id")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        tables.replace_candles(rows, root)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert ops.trailing_window(tables.read_stored_candles(spark, root), T0 + 5000, 86_400).count() == 20
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_compacted_outbox_takes_in_later_messages(spark):
    root = fresh_root()
    # Made-up messages; the writer's clock runs behind at the third.
    rows = [(1, "a", 10, 100, True, "old"), (2, "b", 10, 110, True, None), (3, "a", 10, 50, True, "new"),
            (4, "a", 10, 120, False, "newest")]
    log = spark.createDataFrame(rows, schemas.OUTBOX_WRITES)

    def ids(frame):
        return sorted(r.message_id for r in frame.collect())

    tables.compact_outbox(log.where("message_id < 4"), root)
    assert ids(tables.read_table(spark, root, schemas.OUTBOX_WRITES)) == [2, 3]
    assert ids(tables.outbox_messages(log, root)) == [2, 4]
    for _ in range(2):
        tables.compact_outbox(log, root)
        assert ids(tables.read_table(spark, root, schemas.OUTBOX_WRITES)) == [2, 4]


def test_a_message_that_lands_late_is_not_lost(spark):
    root = fresh_root()
    log = spark.createDataFrame([(k, "a", k, 0, True, str(k)) for k in (1, 2, 3)], schemas.OUTBOX_WRITES)
    tables.compact_outbox(log.where("message_id != 2"), root)
    assert sorted(r.message_id for r in tables.outbox_messages(log, root).collect()) == [1, 2, 3]
    tables.compact_outbox(log.where("message_id = 2"), root)  # the covered files are gone by now
    assert sorted(r.message_id for r in tables.read_table(spark, root, schemas.OUTBOX_WRITES).collect()) == [1, 2, 3]


def test_delivered_messages_shrink(spark):
    root = fresh_root()
    for text in ("old", "new"):
        tables.deliver(spark.createDataFrame([("a", t, True, text) for t in range(5)], schemas.OUTBOX), root)
    tables.compact_deliveries(spark, root)
    assert segments.read(spark, root, tables.OUTBOX_LOG).count() == 5
    tables.deliver(spark.createDataFrame([("a", 0, True, "last")], schemas.OUTBOX), root)
    assert sorted(r.text for r in tables.read_outbox(spark, root).collect()) == ["last"] + ["new"] * 4


def test_a_later_message_wins_even_where_the_clock_went_back(spark, monkeypatch):
    root = fresh_root()
    for now, text in [(2_000, "first"), (1_000, "second")]:
        monkeypatch.setattr(tables.time, "time_ns", lambda now=now: now)
        tables.deliver(spark.createDataFrame([("a", 1, True, text)], schemas.OUTBOX), root)
    assert [r.text for r in tables.read_outbox(spark, root).collect()] == ["second"]
