"""Results do not depend on row order or partitioning; multi-time equals single-time."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.plans import backtest, reports, times
from candlewick.sources import tables
from conftest import table_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def close(a, b, rel=1e-9):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert abs(u - v) <= rel * max(1.0, abs(u), abs(v))
            else:
                assert u == v


def test_reports_ignore_row_order_and_partitioning(spark):
    candles = tables.read_candles(spark, table_dir("sf0.001"))
    shuffled = candles.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(3))
    spike_at = times.newest_spike_time(candles)
    board_at = times.newest_leaderboard_time(candles)
    close(rows(reports.volume_spikes(candles, spike_at)), rows(reports.volume_spikes(shuffled, spike_at)))
    close(rows(reports.top_volume(candles, board_at)), rows(reports.top_volume(shuffled, board_at)))
    hours = times.leaderboard_times(candles)
    close(rows(backtest.leaderboard_at(candles, hours)), rows(backtest.leaderboard_at(shuffled, hours)))


def test_multi_time_spikes_equal_single_time_on_real_tables(spark):
    candles = tables.read_candles(spark, table_dir("sf0.001"))
    some = sorted(r.as_of_ms for r in times.spike_times(candles).collect())[-6:]
    report_times = spark.createDataFrame([(t,) for t in some], "as_of_ms long")
    many = rows(backtest.spikes_at(candles, report_times))
    one = sorted((t, *r) for t in some for r in reports.volume_spikes(candles, t).collect())
    close(many, one)


def test_per_symbol_and_shared_agree_when_aligned(spark):
    candles = tables.read_candles(spark, table_dir("sf0.001"))
    spike_at = times.newest_spike_time(candles)
    # Keep the names whose newest open time is the newest of all: an aligned set.
    newest = candles.agg(F.max("open_time_ms")).first()[0]
    current = candles.groupBy("name").agg(F.max("open_time_ms").alias("m")).where(F.col("m") == newest)
    aligned = candles.join(current.select("name"), "name", "left_semi")
    close(rows(reports.volume_spikes(aligned, spike_at)),
          rows(reports.volume_spikes(aligned, spike_at, latest="per_symbol")))
