"""Hand-derived cases for the spike report and the trailing-day leaderboard."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles as ops
from candlewick.plans import backtest, prices, reports
from helpers import MILLION, T0, candle, candles_df

SPIKE_AT = T0 + 5000
BOARD_AT = T0 - 1000


def m(v):
    return v * MILLION


@pytest.fixture()
def aligned(spark):
    rows = []
    for name, series in {
        "AUSDT": {2: 4, 1: 6, 0: 9},          # threshold 8; a sample sigma would give 9.24
        "BUSDT": {2: 4, 1: 6, 0: 8},          # equality never alerts
        "CUSDT": {2: 5, 1: 5, 0: 5.5},        # zero variance: any increase alerts
        "DUSDT": {0: 100},                    # no baseline, no alert
        "EUSDT": {50: 1000, 49: 4, 1: 6, 0: 9},  # age 49 inside the window, 50 outside
    }.items():
        rows += [candle(name, age, m(v)) for age, v in series.items()]
    return candles_df(spark, rows)


@pytest.fixture()
def stale(spark):
    rows = [candle("HUSDT", a, m(v)) for a, v in {3: 4, 2: 50, 1: 6, 0: 5}.items()]
    rows += [candle("SUSDT", a, m(v)) for a, v in {4: 4, 3: 6, 2: 9}.items()]
    return candles_df(spark, rows)


def spikes(df, latest="shared", k=3.0, as_of=SPIKE_AT):
    out = reports.volume_spikes(df, as_of, latest=latest, k=k).collect()
    return sorted((r.name, r.volume / MILLION, r.avg_vol / MILLION) for r in out)


@pytest.mark.parametrize("latest", ["shared", "per_symbol"])
def test_aligned_spikes(aligned, latest):
    assert spikes(aligned, latest) == [("AUSDT", 9, 5), ("CUSDT", 5.5, 5), ("EUSDT", 9, 5)]


def test_stale_symbol_shares_its_latest_time(stale):
    assert spikes(stale, "shared") == [("HUSDT", 50, 5), ("SUSDT", 9, 5)]
    assert spikes(stale, "per_symbol") == [("SUSDT", 9, 5)]


def test_unknown_latest_mode_is_rejected(aligned):
    with pytest.raises(ValueError):
        reports.volume_spikes(aligned, SPIKE_AT, latest="newest")


def test_raising_k_never_adds_alerts(aligned, stale):
    for df in (aligned, stale):
        counts = [len(spikes(df, k=k)) for k in (0.0, 1.0, 3.0, 10.0, 100.0)]
        assert counts == sorted(counts, reverse=True)


def test_repeated_rows_count_in_baseline_and_as_candidates(spark):
    rows = [candle("AUSDT", 2, m(4)), candle("AUSDT", 1, m(6)),
            candle("AUSDT", 0, m(9)), candle("AUSDT", 0, m(9))]
    assert spikes(candles_df(spark, rows)) == [("AUSDT", 9, 5), ("AUSDT", 9, 5)]


def test_unusable_rows_are_ignored(spark):
    rows = [candle("AUSDT", 2, m(4)), candle("AUSDT", 1, m(6)), candle("AUSDT", 0, m(9)),
            candle("AUSDT", 3, float("nan")), candle("AUSDT", 4, float("inf"))]
    rows.append((None, "AUSDT", None, 1.0, 1.0, 1.0, 1.0, m(1000), None))
    assert spikes(candles_df(spark, rows)) == [("AUSDT", 9, 5)]


def test_ten_equal_volumes_do_not_alert_on_an_eleventh(spark):
    rows = [candle("AUSDT", a, 0.1) for a in range(1, 11)] + [candle("AUSDT", 0, 0.1)]
    assert reports.volume_spikes(candles_df(spark, rows), SPIKE_AT).count() == 0


@pytest.fixture()
def board_rows(spark):
    rows = [
        candle("AUSDT", 480, 1000, close=1),   # closes in the cutoff second: excluded
        candle("AUSDT", 479, 3, close=2),      # oldest included candle
        candle("AUSDT", 1, 4, close=3),        # supplies the latest close
        candle("AUSDT", 0, 1000, close=4),     # not yet closed at the report time
        candle("BUSDT", 1, 5, close=9),
        candle("BUSDT", 1, 5, close=9),        # duplicates count twice
        candle("CUSDT", 481, 99, close=7),     # nothing in the window: absent
    ]
    return candles_df(spark, rows)


def test_trailing_day_leaderboard(board_rows):
    got = [(r.rank, r.name, r.sum_volume, r.close) for r in reports.top_volume(board_rows, BOARD_AT).collect()]
    assert got == [(1, "BUSDT", 10.0, 9.0), (2, "AUSDT", 7.0, 3.0)]


def test_leaderboard_at_many_times_equals_single_time(spark, board_rows):
    times = spark.createDataFrame([(BOARD_AT,), (BOARD_AT - 3_600_000,), (T0 + 3_599_000,)], "as_of_ms long")
    many = {(r.as_of_ms, r.rank): (r.name, r.sum_volume, r.close)
            for r in backtest.leaderboard_at(board_rows, times).collect()}
    for (t,) in times.collect():
        one = {(t, r.rank): (r.name, r.sum_volume, r.close) for r in reports.top_volume(board_rows, t).collect()}
        assert {k: v for k, v in many.items() if k[0] == t} == one


def test_unbroken_series_sums_479_candles(spark):
    rows = [candle("AUSDT", a, 1.0) for a in range(0, 600)]
    got = reports.top_volume(candles_df(spark, rows), BOARD_AT).collect()
    assert got[0].sum_volume == 479.0


def test_latest_close_prefers_greatest_non_null_among_ties(spark):
    rows = [candle("AUSDT", 0, 1.0, close=2.0), candle("AUSDT", 0, 1.0, close=5.0),
            (None, "AUSDT", candle("AUSDT", 0, 1)[2], None, None, None, None, 1.0, candle("AUSDT", 0, 1)[8]),
            candle("BUSDT", 0, 1.0, close=1.0)]
    df = candles_df(spark, rows).withColumn("close", F.when(F.col("name") == "BUSDT", None).otherwise(F.col("close")))
    got = {r.name: r.close for r in ops.latest_close(ops.usable(df)).collect()}
    assert got == {"AUSDT": 5.0, "BUSDT": None}


def test_population_stddev_uses_divisor_n(spark):
    rows = [candle("AUSDT", i, v) for i, v in enumerate([2, 4, 4, 4, 5, 5, 7, 9])] + [candle("BUSDT", 0, 3.0)]
    got = {r.name: (r.n, r.stddev_vol) for r in ops.population_stddev(candles_df(spark, rows)).collect()}
    assert got == {"AUSDT": (8, 2.0), "BUSDT": (1, 0.0)}


def test_spikes_at_many_times_equal_single_time(spark, aligned, stale):
    for df in (aligned, stale):
        ts = [SPIKE_AT, SPIKE_AT - 180_000, SPIKE_AT - 360_000, SPIKE_AT + 1_000_000]
        times = spark.createDataFrame([(t,) for t in ts], "as_of_ms long")
        many = sorted((r.as_of_ms, r.name, r.open_time_ms, r.volume) for r in backtest.spikes_at(df, times).collect())
        one = sorted((t, r.name, r.open_time_ms, r.volume)
                     for t in ts for r in reports.volume_spikes(df, t).collect())
        assert many == one


def test_candle_dedup_keeps_smallest_id(spark):
    rows = [(7, "AUSDT", 1, 1.0, 1.0, 1.0, 1.0, 5.0, 2), (3, "AUSDT", 1, 1.0, 1.0, 1.0, 1.0, 5.0, 2),
            (4, "AUSDT", None, 1.0, 1.0, 1.0, 1.0, 5.0, 2), (9, "ausdt", 1, 1.0, 1.0, 1.0, 1.0, 6.0, 2)]
    got = sorted((r.id, r.name) for r in ops.candle_dedup(candles_df(spark, rows)).collect())
    assert got == [(3, "AUSDT"), (9, "ausdt")]


def test_baselines_longer_than_two_days_see_all_their_rows(spark):
    rows = candles_df(spark, [candle("AUSDT", age, 100.0 + age % 7) for age in range(1, 5 * 480, 16)]
                      + [candle("AUSDT", 0, 1e6)])
    as_of, lookback = T0 + 5000, 5 * 86_400
    times = spark.createDataFrame([(as_of,)], "as_of_ms long")
    one = reports.volume_spikes(rows, as_of, lookback).collect()
    many = backtest.spikes_at(rows, times, lookback).collect()
    assert len(one) == len(many) == 1
    assert many[0].avg_vol == pytest.approx(one[0].avg_vol)


def test_candles_of_a_stopped_symbol_are_sent_once_per_chunk(spark):
    # Made-up candle whose open time stays latest for ten days, which hold 4,800 report times.
    start = 400 * backtest.CHUNK_MS
    row = spark.createDataFrame([(start, start + 179_999, [start + 179_999], [backtest.OPEN_END])],
                                "open_time_ms long, close_time_ms long, latest_a array<long>, latest_b array<long>")
    last = start + 10 * backtest.DAY_MS - 1
    assert row.select(backtest._chunks_of(9_001_000, last, None)).first()[0] == [400, 401, 402, 403, 404]


def test_tuning_reads_the_history_once_for_all_lookbacks(spark, monkeypatch):
    rows = [(n, k * 180_000, k * 180_000 + 179_999, 10.0 + k % 7, 100.0 + k) for n in ("AUSDT", "BUSDT") for k in range(60)]
    candles = spark.createDataFrame(rows, "name string, open_time_ms long, close_time_ms long, volume double, close double")
    calls, real = [], backtest.distinct_candles
    monkeypatch.setattr(backtest, "distinct_candles", lambda df: calls.append(1) or real(df))
    report_times = candles.select((F.col("close_time_ms") + 5001).alias("as_of_ms")).distinct()
    got = {(r["lookback_s"], r["k"]): r["n_alerts"] for r in prices.tuning(candles, report_times, 59 * 180_000 + 185_000).collect()}
    assert len(calls) == 1
    for lookback_s in prices.LOOKBACKS_S:
        for k in (0, 1, 2):
            assert got[lookback_s, k] == prices.fresh_alerts(backtest.spikes_at(candles, report_times, lookback_s, k)).count()
    assert got[3600, 0] > 0


def test_just_closed_alerts_leave_out_repeats_of_old_ones(spark, stale):
    report_times = spark.createDataFrame([(SPIKE_AT,), (SPIKE_AT - 360_000,)], "as_of_ms long")
    every = sorted(map(tuple, backtest.spikes_at(stale, report_times).collect()))
    fresh = sorted(map(tuple, backtest.spikes_at(stale, report_times, delay_ms=prices.ALERT_DELAY_MS).collect()))
    assert fresh == [r for r in every if r[0] == r[2] + prices.ALERT_DELAY_MS]
    assert 0 < len(fresh) < len(every)
