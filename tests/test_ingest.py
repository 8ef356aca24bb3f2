"""Start-up load: universe text file, rejects table and replaced candle table."""

from __future__ import annotations

import json
import os
import tempfile

from candlewick import schemas
from candlewick.plans import ingest
from candlewick.sources import tables
from helpers import kline


def test_startup_backfill_writes_all_three_tables(spark):
    listing = json.dumps({"symbols": [{"symbol": "AUSDT"}, {"symbol": "BUSDT"}, {"symbol": "CBUSD"}]})
    info = spark.createDataFrame([(1, 86_400_000 * 3 + 30_000, listing)], schemas.EXCHANGE_INFO)
    good = [kline(i * 180_000, i * 180_000 + 179_999, str(i + 1)) for i in range(4)]
    bad = [[4 * 180_000, "1", "1", "1", "1"], kline(5 * 180_000, 5 * 180_000 + 179_999, "NaN")]
    forming = kline(6 * 180_000, 6 * 180_000 + 179_999, "7")
    payloads = spark.createDataFrame([
        (1, "AUSDT", 0, 498, json.dumps(good + bad + [forming])),
        (2, "BUSDT", 0, 498, '{"code":-1003,"msg":"made-up error for the test"}'),
        (3, "CBUSD", 0, 498, json.dumps(good + [forming])),   # not a USDT symbol
        (4, "AUSDT", 0, 1, json.dumps(good[:1] + [forming])),  # a tick, not the backfill
    ], schemas.KLINE_PAYLOADS)
    root = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "run")
    done = ingest.run_startup_backfill(info, payloads, root)

    universe = sorted(r.symbol for r in tables.read_lines(spark, done.universe_root, "symbol").collect())
    assert universe == ["AUSDT", "BUSDT"]
    stored = tables.read_stored_candles(spark, done.candles_root)
    assert sorted((r.name, r.open_time_ms, r.volume) for r in stored.collect()) == [
        ("AUSDT", i * 180_000, float(i + 1)) for i in range(4)]
    rejects = tables.read_table(spark, done.rejects_root, schemas.REJECTS)
    assert sorted((r.response_id, r.pos, r.reason) for r in rejects.collect()) == [(1, 4, "close_time"), (1, 5, "volume")]


def test_backfill_keeps_the_last_498_closed_elements(spark):
    listing = json.dumps({"symbols": [{"symbol": "AUSDT"}]})
    info = spark.createDataFrame([(1, 30_000, listing)], schemas.EXCHANGE_INFO)
    elements = [kline(i * 180_000, i * 180_000 + 179_999, "1") for i in range(502)]
    payloads = spark.createDataFrame([(1, "AUSDT", 0, 498, json.dumps(elements))], schemas.KLINE_PAYLOADS)
    typed = ingest.backfill_candles(info, payloads)
    opens = sorted(r.open_time_ms for r in typed.collect())
    assert len(opens) == 498 and opens[0] == 3 * 180_000 and opens[-1] == 500 * 180_000
