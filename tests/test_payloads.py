"""Decoding landed responses: symbols, klines, futures snapshots."""

from __future__ import annotations

import json

import pytest

from candlewick import schemas
from candlewick.operators import klines, snapshot, symbols
from candlewick.plans import ingest
from candlewick.sources import payloads
from helpers import kline, kline_payload


def listing(spark, rows):
    return spark.createDataFrame(rows, schemas.EXCHANGE_INFO)


def test_quote_suffix_and_count(spark):
    body = json.dumps({"symbols": [{"symbol": s} for s in ["AUSDT", "BBUSD", "CUSDT_240329", "USDTD", "eusdt"]]
                       + [{"symbol": None}, {"pair": "x"}]})
    info = listing(spark, [(1, 1000, body), (2, 2000, '{"code":-1,"msg":"x"}'), (3, 3000, '{"symbols": [')])
    kept = symbols.filter_quote_suffix(payloads.decode_symbols(info)).collect()
    assert [(r.response_id, r.pos, r.symbol) for r in kept] == [(1, 0, "AUSDT")]
    counts = [(r.response_id, r.n_symbols, r.n_usdt) for r in symbols.symbol_count(info).collect()]
    assert counts == [(1, 7, 1)]


def test_universe_is_the_newest_day(spark):
    day = 86_400_000
    info = listing(spark, [
        (1, 5 * day + 30_000, json.dumps({"symbols": [{"symbol": "OLDUSDT"}]})),
        (2, 6 * day + 30_000, json.dumps({"symbols": [{"symbol": "AUSDT"}, {"symbol": "XUSDT_250926"}]})),
        (3, 6 * day + 90_000, json.dumps({"symbols": [{"symbol": "AUSDT"}, {"symbol": "BUSDT"}]})),
        (4, 7 * day, '{"code":-1003,"msg":"made-up error for the test"}'),
    ])
    assert sorted(r.symbol for r in symbols.symbol_universe(info).collect()) == ["AUSDT", "BUSDT"]


def klines_df(spark, rows):
    return spark.createDataFrame(rows, schemas.KLINE_PAYLOADS)


def test_closed_candle_is_typed(spark):
    body = ('[[1706745420000, "10.0", "12.0", "9.0", "11.0", "100", 1706745599999, "1050.5", 7, "0", "0", "0"],'
            ' [1706745600000, "11.0", "11.0", "11.0", "11.0", "1", 1706745779999, "11.0", 1, "0", "0", "0"]]')
    typed = ingest.typed_closed_elements(klines_df(spark, [(1, "AUSDT", 0, 498, body)]))
    rows = [tuple(r) for r in klines.valid_candles(typed).select(*schemas.CANDLE_COLUMNS).collect()]
    assert rows == [("AUSDT", 1706745420000, 10.0, 12.0, 9.0, 11.0, 1050.5, 1706745599999)]


def test_bad_responses_yield_nothing(spark):
    one = kline_payload([kline(0, 179_999, "5")])
    # Made-up error bodies and broken JSON, as an API might return them.
    rows = [(1, "AUSDT", 0, 1, "[]"), (2, "AUSDT", 0, 1, one), (3, "AUSDT", 0, 1, '{"code":-1,"msg":"x"}'),
            (4, "AUSDT", 0, 1, '[[1706745420000, "1"'), (5, "AUSDT", 0, 1, "[1, 2]")]
    typed = ingest.typed_closed_elements(klines_df(spark, rows))
    assert typed.count() == 0
    assert payloads.decode_klines(klines_df(spark, rows)).count() == 1


def test_short_and_nan_elements_are_rejected(spark):
    short = [0, "1", "1", "1", "1"]
    nan = kline(180_000, 359_999, "NaN")
    bad_price = kline(360_000, 539_999, "3", price="Infinity")
    body = kline_payload([short, nan, bad_price, kline(540_000, 719_999, "4"), kline(720_000, 899_999, "9")])
    typed = ingest.typed_closed_elements(klines_df(spark, [(9, "AUSDT", 0, 1, body)]))
    got = sorted((r.pos, r.reason) for r in klines.rejects(typed).collect())
    assert got == [(0, "close_time"), (1, "volume"), (2, "price")]
    assert [r.open_time_ms for r in klines.valid_candles(typed).collect()] == [540_000]


def test_forming_candle_dropped_by_position(spark):
    body = kline_payload([kline(i * 180_000, i * 180_000 + 179_999, str(i + 1)) for i in range(5)])
    decoded = payloads.decode_klines(klines_df(spark, [(1, "AUSDT", 0, 498, body)]))
    assert sorted(r.pos for r in klines.drop_forming_candle(decoded).collect()) == [0, 1, 2, 3]
    kept = klines.keep_last_closed(klines.drop_forming_candle(decoded), 2)
    assert sorted(r.pos for r in kept.collect()) == [2, 3]


def futures(spark, elements, rid=1, fetched=3_599_999):
    return spark.createDataFrame([(rid, fetched, json.dumps({"success": True, "result": elements}))],
                                 schemas.FUTURES_SNAPSHOTS)


SNAPSHOT_ELEMENTS = [
    {"name": "A-PERP", "perpetual": True, "last": 10.0, "change1h": 0.01, "change24h": -0.05, "volumeUsd24h": 3e6},
    {"name": "B-PERP", "perpetual": True, "last": 2.5, "change1h": 0.03, "change24h": 0.10, "volumeUsd24h": 9e6},
    {"name": "C-0329", "perpetual": False, "last": 11.0, "change1h": 0.50, "change24h": 0.50, "volumeUsd24h": 99e6},
    {"name": "D-PERP", "perpetual": True, "last": None, "change1h": -0.02, "change24h": 0.02, "volumeUsd24h": 1e6},
]


def test_snapshot_projection(spark):
    rows = snapshot.scan_snapshot(futures(spark, SNAPSHOT_ELEMENTS)).collect()
    assert [(r.id, r.name, r.last, r.oi) for r in rows] == [(1, "A-PERP", 10.0, 0.0), (2, "B-PERP", 2.5, 0.0),
                                                             (3, "D-PERP", 0.0, 0.0)]


def test_snapshot_rankings(spark):
    _, current = snapshot.current_snapshot(futures(spark, SNAPSHOT_ELEMENTS))
    def names(df):
        return [r.name for r in df.orderBy("rank").collect()]

    assert names(snapshot.top_snapshot_volume(current)) == ["B-PERP", "A-PERP", "D-PERP"]
    assert names(snapshot.top_movers(current, 1, 2, "DESC")) == ["B-PERP", "A-PERP"]
    assert names(snapshot.top_movers(current, 1, 2, "ASC")) == ["D-PERP", "A-PERP"]
    assert names(snapshot.top_movers(current, 24, 1, "ASC")) == ["A-PERP"]
    for bad in [(2, 1, "DESC"), (1, 1, "desc"), (1, 0, "DESC")]:
        with pytest.raises(ValueError):
            snapshot.top_movers(current, *bad)
    with pytest.raises(ValueError):
        snapshot.top_k_by_column(current, "oi", "DESC", 3)


def test_newest_hour_keeps_latest_page_per_contract(spark):
    hour = 3_600_000
    early = [{"name": "A-PERP", "perpetual": True, "last": 1.0}]
    late = [{"name": "B-PERP", "perpetual": True, "last": 3.0}, {"name": "A-PERP", "perpetual": True, "last": 2.0}]
    df = futures(spark, early, rid=5, fetched=2 * hour - 900).unionByName(
        futures(spark, late, rid=4, fetched=2 * hour - 500)).unionByName(
        futures(spark, [{"name": "Z-PERP", "perpetual": True}], rid=1, fetched=hour - 1))
    hour_start, current = snapshot.current_snapshot(df)
    assert hour_start == hour
    got = sorted((r.name, r.last, r.id, r.snapshot_ms) for r in current.collect())
    assert got == [("A-PERP", 2.0, 2, 2 * hour - 500), ("B-PERP", 3.0, 1, 2 * hour - 500)]


def test_absent_perpetual_and_name(spark):
    elements = [{"perpetual": True, "last": 1.0}, {"name": "X-PERP", "last": 2.0}, {"name": "Y-PERP", "perpetual": None}]
    rows = snapshot.scan_snapshot(futures(spark, elements)).collect()
    assert [(r.name, r.last) for r in rows] == [("", 1.0)]


def test_text_after_a_response_or_a_null_element_makes_it_broken(spark):
    # Made-up bodies: only the last is an array of arrays and nothing else.
    rows = [(i, "AUSDT", 0, 1, body) for i, body in enumerate(["[[1],[2]]xyz", "[null,[1],[2]]", "[[1],4]", " [[1],[2]] "])]
    got = payloads.decode_klines(klines_df(spark, rows)).collect()
    assert [(r.response_id, r.pos, r.size, r.slots) for r in got] == [(3, 0, 2, ["1"]), (3, 1, 2, ["2"])]


def test_an_odd_snapshot_element_keeps_the_rest_of_its_response(spark):
    # Made-up bodies: an element that is a number, one that is null, and text after the object.
    good = '{"name": "A-PERP", "perpetual": true, "last": 1.5}'
    rows = [(1, 0, '{"result": [%s, 4, null]}' % good), (2, 0, '{"result": [%s]} x' % good)]
    frame = spark.createDataFrame(rows, schemas.FUTURES_SNAPSHOTS)
    got = sorted((r.response_id, r.pos, r.name, r.last) for r in payloads.decode_snapshot(frame).collect())
    assert got == [(1, 0, "A-PERP", 1.5), (1, 1, None, None), (1, 2, None, None)]


def test_newest_hour_steps_back_over_unreadable_responses(spark):
    hour = snapshot.HOUR_MS
    rows = [(1, hour - 1, '{"result": []}'), (2, 2 * hour - 1, '{"result": []}'), (3, 4 * hour - 1, '{"success": false}')]
    frame = spark.createDataFrame(rows, schemas.FUTURES_SNAPSHOTS)
    assert snapshot.newest_snapshot_hour(frame) == hour
    assert snapshot.newest_snapshot_hour(frame.where("response_id = 3")) is None


# Made-up bodies. The last ones close or extend whatever is put around them.
WHOLE = ['{}', ' {} ', '\n{}\t']
BROKEN = ['{}} trailing', '{},"x":1', '{}],"x":[1', '{}]', '{} {}', '{}x', '{}}}', '{},{}', "'{}'", '[{}', '{}],[{}']


@pytest.mark.parametrize("decode, schema, before, body", [
    (payloads.decode_klines, schemas.KLINE_PAYLOADS, ("AUSDT", 0, 1), "[[1],[2]]"),
    (payloads.decode_symbols, schemas.EXCHANGE_INFO, (0,), '{"symbols":[{"symbol":"A"}]}'),
    (payloads.decode_snapshot, schemas.FUTURES_SNAPSHOTS, (0,), '{"result":[{"name":"A"}]}'),
    (symbols.price_scales, schemas.EXCHANGE_INFO, (0,), '{"symbols":[{"symbol":"A","pricePrecision":2}]}'),
])
def test_only_whole_bodies_count(spark, decode, schema, before, body):
    rows = [(k, *before, form.replace("{}", body)) for k, form in enumerate(WHOLE + BROKEN)]
    found = decode(spark.createDataFrame(rows, schema)).select("response_id").distinct().collect()
    assert sorted(r["response_id"] for r in found) == list(range(len(WHOLE)))


def test_numbers_stay_as_sent(spark):
    texts = ["1.50", "1e3", "-0.10E-05", "12345678901234567890123", '"a \\" 1.50, 2"', '"1.0"', "0", "null", "true", '"\\u00e9\\\\"']
    body = "[[" + ", ".join(texts) + "], [1.0]]"
    bad = ["[[01]]", "[[1.]]", "[[.5]]", "[[+1]]", "[[1e]]", "[[1 2]]", "[[NaN]]", "[[-]]"]
    rows = [(k, "AUSDT", 0, 1, b) for k, b in enumerate([body, *bad, "[[" + '"x",' * 200_000 + "1.50]]"])]
    found = payloads.decode_klines(klines_df(spark, rows)).where("response_id < 9").collect()
    assert [r["slots"] for r in sorted(found, key=lambda r: r["pos"])] == [
        ["1.50", "1e3", "-0.10E-05", "12345678901234567890123", 'a " 1.50, 2', "1.0", "0", None, "true", "é\\"], ["1.0"]]
    assert payloads.decode_klines(klines_df(spark, rows)).where("response_id = 9").first()["slots"][-1] == "1.50"
