"""Physical plans: filters reach the scan, columns are pruned, no Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from candlewick.operators import candles as ops
from candlewick.operators import snapshot
from candlewick.plans import jobs
from candlewick.sources import tables
from conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_leaderboard_window_reaches_the_scan(spark):
    text = plan_text(jobs.top_volume_24h(spark, table_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(close_time_ms" in p and "LessThan(close_time_ms" in p for p in pushed)
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "open:" not in schema and "high:" not in schema and "id:" not in schema
    assert "TakeOrderedAndProject" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_spike_candidates_use_the_latest_set_in_the_scan(spark):
    text = plan_text(jobs.volume_spikes(spark, table_dir("sf0.001")))
    assert "GreaterThanOrEqual(open_time_ms" in text and "LessThanOrEqual(open_time_ms" in text
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [jobs.latest_close, jobs.top_volume_24h, jobs.leaderboard_backtest])
def test_newest_closes_aggregate_by_hash(spark, job):
    text = plan_text(job(spark, table_dir("sf0.001")))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_deduplication_aggregates_by_hash(spark):
    text = plan_text(ops.candle_dedup(tables.read_candles(spark, table_dir("sf0.001"))))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_only_the_newest_hour_of_snapshots_is_decoded(spark):
    _, current = snapshot.current_snapshot(tables.read_futures_snapshots(spark, table_dir("sf0.001")))
    text = plan_text(current)
    assert "GreaterThanOrEqual(fetched_ms" in text and "LessThan(fetched_ms" in text


def test_symbol_count_needs_no_shuffle(spark):
    text = plan_text(jobs.symbol_count(spark, table_dir("sf0.001")))
    assert "Exchange" not in text
    assert "Generate" not in text


def test_scan_snapshot_ranks_without_a_window(spark):
    text = plan_text(jobs.scan_snapshot(spark, table_dir("sf0.001")))
    assert "Window" not in text and "Exchange" not in text


def test_tick_view_floor_reaches_the_tick_log_scan(spark):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from candlewick.streaming import store
    from helpers import candle, candles_df

    root = os.path.join(tempfile.mkdtemp(prefix="tick-plan-"), "store")
    rows = candles_df(spark, [candle("AUSDT", a, 1.0) for a in range(5)]).select(
        F.col("id").alias("response_id"), F.lit(0).alias("pos"),
        "name", "open_time_ms", "open", "high", "low", "close", "volume", "close_time_ms")
    store.append_ticks(rows, root)
    view = store.tick_view(store.candle_log(spark, root)).where(F.col("open_time_ms") >= F.lit(1706745000000))
    text = plan_text(view)
    scan = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(open_time_ms,1706745000000)" in line for line in scan)
    assert view.count() == len([a for a in range(5) if 1706745600000 - (a + 1) * 180000 >= 1706745000000])
