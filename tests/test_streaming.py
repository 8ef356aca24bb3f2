"""Streams equal batch: file-by-file landing, resends, late candles, restarts."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.plans import backtest, digest as digest_plan, reports
from candlewick.operators import snapshot
from candlewick.sources import tables
from candlewick.streaming import digest, ticks
from conftest import table_dir
from helpers import MILLION, T0, candle, candles_df, close_ms, kline, open_ms

NAMES = ["AUSDT", "BUSDT", "CUSDT"]


ARROW_TYPES = {"LongType()": pa.int64(), "IntegerType()": pa.int32(), "StringType()": pa.string()}


def land(folder: str, file_name: str, rows: list[tuple], schema) -> None:
    """Write landed responses as one Parquet file with the landed column types."""
    cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    arrow = pa.schema([(f.name, ARROW_TYPES[str(f.dataType)]) for f in schema.fields])
    table = pa.table({f.name: list(c) for f, c in zip(schema.fields, cols)}, schema=arrow)
    pq.write_table(table, os.path.join(folder, file_name))


def tick_response(rid: int, name: str, age: int, volume: float) -> tuple:
    closed = kline(open_ms(age), close_ms(age), repr(volume))
    forming = kline(open_ms(age - 1), close_ms(age - 1), "1")
    return (rid, name, close_ms(age) + 6000, 1, json.dumps([closed, forming]))


@pytest.fixture()
def base(spark):
    rows = [candle(n, a, (4 + a % 3) * MILLION) for n in NAMES for a in range(3, 40)]
    return candles_df(spark, rows)


def run(job, spark, landing, checkpoint, make):
    query = make(job, spark, landing, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()


def test_tick_stream_equals_batch(spark, base):
    root = tempfile.mkdtemp(prefix="ticks-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    job = ticks.TickJob(base, os.path.join(root, "store"))
    checkpoint = os.path.join(root, "checkpoint")
    rid = 100
    # Ticks for ages 2..0; CUSDT misses age 1, AUSDT spikes at age 0.
    for age in (2, 1, 0):
        rows = []
        for n in NAMES:
            if n == "CUSDT" and age == 1:
                continue
            rid += 1
            rows.append(tick_response(rid, n, age, (60.0 if (n == "AUSDT" and age == 0) else 5.0) * MILLION))
        # A made-up error body lands beside the ticks; it must be skipped.
        rows.append((rid + 50, "BUSDT", close_ms(age) + 7000, 1, '{"code":-1003,"msg":"made-up"}'))
        land(landing, f"tick-{age}.parquet", rows, schemas.KLINE_PAYLOADS)
    run(job, spark, landing, checkpoint, ticks.start)

    # Restart from the checkpoint with a resent file and CUSDT's late candle.
    shutil.copyfile(f"{landing}/tick-0.parquet", f"{landing}/tick-0-resent.parquet")
    land(landing, "late.parquet", [tick_response(999, "CUSDT", 1, 50.0 * MILLION)], schemas.KLINE_PAYLOADS)
    job = ticks.TickJob(base, os.path.join(root, "store"))
    run(job, spark, landing, checkpoint, ticks.start)

    view = job.ticks(spark)
    keys = [(r.name, r.open_time_ms) for r in view.collect()]
    assert len(keys) == len(set(keys)) == 9
    store = job.store(spark)
    report_times = view.select((F.col("close_time_ms") + 5001).alias("as_of_ms")).distinct()
    want = sorted(tuple(r) for r in backtest.spikes_at(store, report_times).collect())
    got = sorted(tuple(r) for r in job.alert_view(spark).collect())
    assert got == want
    # The late candle alerts at its own tick and the spike at the newest tick.
    assert ("CUSDT", open_ms(1)) in {(r[1], r[2]) for r in got}
    assert ("AUSDT", open_ms(0)) in {(r[1], r[2]) for r in got}
    for (t,) in report_times.collect():
        single = sorted((t, *r) for r in reports.volume_spikes(store, t).collect())
        assert single == [x for x in got if x[0] == t]
    outbox = tables.read_outbox(spark, job.outbox).where(F.col("report") == "volume_spikes")
    assert outbox.count() == report_times.count() == outbox.select("as_of_ms").distinct().count()
    empty = [r.text for r in outbox.collect() if "\n ```" == r.text[-5:] and r.text.count("\n") == 2]
    assert all(t.startswith("``` Binance Unusual Volume 3*sd\n") for t in empty)

    # The hour ending at T0 holds tick closes and the store reaches its
    # HH:59:59, so exactly that leaderboard is delivered, equal to batch.
    hour_times = spark.createDataFrame([(T0 - 1000,)], "as_of_ms long")
    board = sorted(tuple(r) for r in job.board_view(spark).collect())
    assert board == sorted(tuple(r) for r in backtest.leaderboard_at(store, hour_times).collect())
    boards = tables.read_outbox(spark, job.outbox).where(F.col("report") == "top_volume_24h").collect()
    assert [r.as_of_ms for r in boards] == [T0 - 1000]


def futures_response(rid: int, fetched: int, elements: list[dict]) -> tuple:
    return (rid, fetched, json.dumps({"success": True, "result": elements}))


def test_digest_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="digest-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    hour = 3_600_000
    pages = []
    for h in range(3):
        fetched = (h + 1) * hour - 700
        contracts = [{"name": f"C{i}-PERP", "perpetual": i % 4 != 0, "last": float(i + h),
                      "change1h": ((i * 37 + h) % 11 - 5) / 100, "change24h": (i % 7 - 3) / 100,
                      "volumeUsd24h": float((i * 13 + h) % 17) * 1e6} for i in range(14)]
        pages.append([futures_response(10 * h + 1, fetched, contracts[:8]),
                      futures_response(10 * h + 2, fetched + 10, contracts[8:] + contracts[:1])])
    for h, page in enumerate(pages):
        # A made-up failure body and a truncated one land with each hour's pages.
        extra = [(900 + h, (h + 1) * hour - 600, '{"success":false,"error":"made-up"}'),
                 (950 + h, (h + 1) * hour - 500, '{"success": true, "result": [{"name": "X')]
        land(landing, f"hour-{h}.parquet", page + extra, schemas.FUTURES_SNAPSHOTS)
    job = digest.DigestJob(os.path.join(root, "store"))
    checkpoint = os.path.join(root, "checkpoint")
    run(job, spark, landing, checkpoint, digest.start)
    shutil.copyfile(f"{landing}/hour-1.parquet", f"{landing}/hour-1-resent.parquet")
    run(job, spark, landing, checkpoint, digest.start)

    landed = spark.read.schema(schemas.FUTURES_SNAPSHOTS).parquet(landing)
    want = digest_plan.digest_sections(snapshot.hourly_snapshots(landed)).collect()
    got = job.sections(spark).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    outbox = tables.read_outbox(spark, job.outbox)
    assert outbox.count() == 3
    _, current = snapshot.current_snapshot(landed)
    assert sorted(map(tuple, job.current_snapshot(spark).collect())) == sorted(map(tuple, current.collect()))


def test_streams_read_a_table_of_part_files(spark, tmp_path):
    from candlewick.plans import jobs
    whole = table_dir("sf0.001")
    for name in ("candles", "kline_payloads", "futures_snapshots"):
        spark.read.parquet(f"{whole}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.tick_ingest, jobs.hourly_snapshot_digest):
        want, got = (sorted(map(str, job(spark, folder).collect())) for folder in (whole, str(tmp_path)))
        assert want and got == want


def test_leaderboard_missed_in_an_outage_is_delivered_later(spark, tmp_path):
    """Ticks at 23:30, then none until 01:30: the report of 23:59:59 is not lost."""
    midnight = T0
    base = candles_df(spark, [candle("AUSDT", 400, MILLION)])
    job = ticks.TickJob(base, str(tmp_path / "state"), alerts=False)
    for number, close in enumerate([midnight - 30 * 60_000 - 1, midnight + 90 * 60_000 - 1, midnight + 150 * 60_000 - 1]):
        elements = [kline(close - 179_999, close, "5.0"), kline(close + 1, close + 180_000, "1.0")]
        batch = spark.createDataFrame([(number, "AUSDT", close + 5000, 1, json.dumps(elements))], schemas.KLINE_PAYLOADS)
        job.process(batch, number)
    times_due = {r["as_of_ms"] for r in job.board_view(spark).collect()}
    assert times_due == {midnight - 1000, midnight + 2 * 3_600_000 - 1000}
