"""What the tick stream evaluates again, and how its stored tables stay small. All candles are made up."""

from __future__ import annotations

import dataclasses
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import klines
from candlewick.plans import backtest, gaps, ingest, prices
from candlewick.sources import segments, tables
from candlewick.streaming import landing, store, ticks
from helpers import CANDLE_MS, MILLION, T0, candle, candles_df, close_ms, kline, open_ms

NAMES = ["AUSDT", "BUSDT", "CUSDT"]


def responses(spark, rows: list[tuple[int, str, int, float]]):
    """Tick responses ``(response_id, name, age, volume)``, each with its forming candle."""
    made = []
    for number, name, age, volume in rows:
        elements = [kline(open_ms(age), close_ms(age), repr(volume)), kline(open_ms(age - 1), close_ms(age - 1), "1")]
        made.append((number, name, close_ms(age) + 6000, 1, json.dumps(elements)))
    return spark.createDataFrame(made, schemas.KLINE_PAYLOADS)


def evaluated(spark, job) -> int:
    return store.read_runs(spark, f"{job.root}/alerts").where("as_of_ms is not null").count()


def test_only_reports_that_a_candle_can_change_are_evaluated(spark, tmp_path):
    base = candles_df(spark, [candle(n, a, (4 + a % 3) * MILLION) for n in NAMES for a in range(80, 140)])
    job = ticks.TickJob(base, str(tmp_path), leaderboard=False)
    landed = [(1000 - a, n, a, (5 + a % 4) * MILLION) for a in range(80) for n in NAMES if (n, a) != ("CUSDT", 60)]
    job.process(responses(spark, landed), 0)
    assert evaluated(spark, job) == 80

    def new_evaluations(rows, batch_id):
        before = evaluated(spark, job)
        job.process(responses(spark, rows), batch_id)
        return evaluated(spark, job) - before

    assert new_evaluations([(2000, "BUSDT", 30, 5 * MILLION)], 1) == 0  # landed again under a new number
    late = [(2001, "CUSDT", 60, 90 * MILLION)]
    assert new_evaluations(late, 2) == 50  # the 150 minutes after it
    assert new_evaluations(late, 2) == 0  # the batch is replayed
    times = job.ticks(spark).select((F.col("close_time_ms") + 5001).alias("as_of_ms")).distinct()
    want = sorted(map(tuple, backtest.spikes_at(job.store(spark), times).collect()))
    assert sorted(map(tuple, job.alert_view(spark).collect())) == want and any(r[2] == open_ms(60) for r in want)


def test_a_late_candle_at_a_stopped_symbols_last_time_changes_all_later_reports(spark, tmp_path):
    """DUSDT stopped at age 50, so candles of that time are judged ever since."""
    base = candles_df(spark, [candle(n, a, 5 * MILLION) for n in NAMES for a in range(30, 100) if (n, a) != ("AUSDT", 50)]
                      + [candle("DUSDT", a, MILLION) for a in range(50, 60)])
    job = ticks.TickJob(base, str(tmp_path), leaderboard=False)
    job.process(responses(spark, [(100 - a, n, a, 5 * MILLION) for a in range(30) for n in NAMES]), 0)
    before = evaluated(spark, job)
    job.process(responses(spark, [(200, "AUSDT", 50, 90 * MILLION)]), 1)
    assert evaluated(spark, job) - before == 30 + 1
    times = job.ticks(spark).select((F.col("close_time_ms") + 5001).alias("as_of_ms")).distinct()
    want = sorted(map(tuple, backtest.spikes_at(job.store(spark), times).collect()))
    assert sorted(map(tuple, job.alert_view(spark).collect())) == want


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """A stream's tables after four batches, with a repeated landed candle and a reject in each batch."""
    rows = [candle(n, a, MILLION) for n in NAMES for a in range(10, 30)]
    job = ticks.TickJob(candles_df(spark, rows + rows[:1]), str(tmp_path_factory.mktemp("streamed")))
    for age in range(3, -1, -1):
        batch = responses(spark, [(50 - 5 * age + k, n, age, 2 * MILLION) for k, n in enumerate(NAMES)])
        job.process(batch.unionByName(responses(spark, [(500 - age, "AUSDT", age, float("nan"))])), 3 - age)
    return job


@pytest.fixture()
def stored(streamed, tmp_path):
    """A copy of these tables for one test."""
    shutil.copytree(streamed.root, tmp_path / "stream")
    return dataclasses.replace(streamed, root=str(tmp_path / "stream"))


def contents(spark, job):
    every = [job.store(spark).drop("id"), store.reject_view(spark, job.root), job.alert_view(spark), job.board_view(spark),
             tables.read_outbox(spark, job.outbox)]
    return [sorted(map(str, df.collect())) for df in every]


def test_rewritten_tables_keep_their_rows_in_few_files(spark, stored):
    before = contents(spark, stored)
    assert len(before[0]) == 61 + 12 and len(before[1]) == 4
    stored.compact(spark)
    files = {(r["table_name"], str(r["day"])): (r["n_rows"], r["n_files"]) for r in stored.stored_files(spark).collect()}
    assert files == {("candles", "2024-01-31"): (73, 1), ("rejects", "2024-01-31"): (3, 1), ("rejects", "2024-02-01"): (1, 1)}
    assert contents(spark, stored) == before
    stored.base_candles = stored.base_candles.limit(0)  # no longer read
    assert contents(spark, stored) == before
    for table in ("candles", "rejects", "outbox", "alerts-runs"):
        found = segments.segments(spark, f"{stored.root}/{table}")
        assert len(found.live) == 1 and len(segments.expired(spark, f"{stored.root}/{table}")) == len(found.every) - 1

    # The stream goes on: a response that landed before, and a new one.
    stored.process(responses(spark, [(900, "AUSDT", 0, 9 * MILLION), (901, "BUSDT", -1, 9 * MILLION)]), 5)
    after = contents(spark, stored)
    assert len(after[0]) == 74 and set(before[0]) < set(after[0]) and len(after[4]) == len(before[4]) + 1
    stored.compact(spark)
    assert contents(spark, stored) == after


def test_an_interrupted_rewrite_changes_nothing_and_rows_written_meanwhile_stay(spark, stored, monkeypatch):
    before, write = contents(spark, stored), segments._write

    def broken(df, target, schema, by):
        write(df, target, schema, by)
        os.remove(f"{target}/_SUCCESS")
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(segments, "_write", broken)
    with pytest.raises(RuntimeError):
        stored.compact(spark)
    monkeypatch.setattr(segments, "_write", write)
    assert contents(spark, stored) == before

    def meanwhile(df, target, schema, by):
        monkeypatch.setattr(segments, "_write", write)
        stored.append(klines.valid_candles(ingest.tick_candles(responses(spark, [(950, "CUSDT", -1, MILLION)]))))
        write(df, target, schema, by)

    monkeypatch.setattr(segments, "_write", meanwhile)
    stored.compact(spark)
    rows = contents(spark, stored)[0]
    assert len(rows) == 74 and set(before[0]) < set(rows)


def test_summaries_do_not_grow_with_batches(spark, stored):
    daily = segments.read(spark, f"{stored.root}/daily", store.DAILY)
    hourly = segments.read(spark, f"{stored.root}/hourly", store.HOURLY)
    assert daily.count() == daily.select("name", "close_day").distinct().count() == 3
    assert hourly.count() == hourly.select("name", "h").distinct().count()
    want = backtest.hourly_sums(stored.store(spark))
    assert sorted(map(tuple, hourly.drop("version").collect())) == sorted(map(tuple, want.collect()))


def test_leaderboard_with_stored_sums_reads_only_cut_hours(spark):
    candles = candles_df(spark, [candle(n, a, (a % 7 + k) * MILLION, close=a + 1) for k, n in enumerate(NAMES) for a in range(600)])
    times = spark.createDataFrame([(T0 - 1000,), (T0 - 1_700_000,)], "as_of_ms long")
    want = sorted(map(tuple, backtest.leaderboard_at(candles, times).collect()))
    cut = candles.where((F.col("close_time_ms") >= T0 - 3_600_000) | F.col("close_time_ms").between(T0 - 25 * 3_600_000, T0 - 24 * 3_600_000))
    got = backtest.leaderboard_at(cut, times, hourly=backtest.hourly_sums(candles))
    assert sorted(map(tuple, got.collect())) == want and len(want) == 6


def test_a_backlog_runs_in_several_batches(spark, tmp_path):
    folder, sizes = tmp_path / "landing", []
    for age in range(3):
        responses(spark, [(age, "AUSDT", age, 1.0)]).coalesce(1).write.mode("append").parquet(str(folder))
    one_file = max(p.stat().st_size for p in folder.glob("*.parquet"))
    query = landing.start(lambda batch, number: sizes.append(batch.count()), schemas.KLINE_PAYLOADS, spark, str(folder),
                          str(tmp_path / "checkpoint"), max_bytes_per_trigger=one_file)
    query.awaitTermination()
    assert sizes == [1, 1, 1]


def test_streams_read_files_of_any_name(spark, tmp_path):
    folder, rows = tmp_path / "kline_payloads.parquet", []
    responses(spark, [(1, "AUSDT", 1, 1.0)]).coalesce(1).write.parquet(str(folder))
    next(folder.glob("*.parquet")).rename(folder / "000000_0")
    path, name = tables.landing(spark, str(tmp_path), "kline_payloads")
    landing.start(lambda batch, _: rows.extend(batch.collect()), schemas.KLINE_PAYLOADS, spark, path,
                  str(tmp_path / "checkpoint"), file_glob=name).awaitTermination()
    assert len(rows) == 1


def test_gaps_are_filled_once(spark, tmp_path):
    ages = [0, 1, 5, 6, 9, 20]
    job = ticks.TickJob(candles_df(spark, [candle("AUSDT", a, MILLION) for a in ages + [5]]), str(tmp_path))
    landed = spark.createDataFrame(
        [(k, 0, *candle("AUSDT", a, 7.0)[1:]) for k, a in enumerate([3, 3, 6, 7, 8, 30])] + [(9, 0, *candle("BUSDT", 3, 7.0)[1:])],
        "response_id long, pos int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CANDLE_FIELDS))
    found = sorted((r["gap_end_ms"], r["gap_start_ms"], r["n_missing"], r["n_recovered"]) for r in job.repair(landed).collect())
    assert found == [(open_ms(10), open_ms(19), 10, 0), (open_ms(7), open_ms(8), 2, 2), (open_ms(2), open_ms(4), 3, 1)]
    stored = sorted((r["name"], r["open_time_ms"]) for r in job.ticks(spark).collect())
    assert stored == [("AUSDT", open_ms(a)) for a in (8, 7, 3)]
    assert sum(r["n_recovered"] for r in job.repair(landed).collect()) == 0 and job.ticks(spark).count() == 3
    assert gaps.candle_gaps(job.store(spark).limit(0), landed).isEmpty()


def test_last_known_price(spark):
    day = 86_400_000
    rows = [("A", T0 - 3 * day, 1.0), ("A", T0 - 10, 2.0), ("A", T0 - 10, 3.0), ("A", T0 + 5, 4.0), ("A", T0 + 7, float("nan")),
            ("A", T0 + 8, None), ("B", T0, 9.0)]
    candles = candles_df(spark, [(None, n, t - CANDLE_MS, 1.0, 1.0, 1.0, c, 1.0, t) for n, t, c in rows])
    asked = [("A", T0 - 3 * day, None), ("A", T0 - day, 1.0), ("A", T0 - 10, 1.0), ("A", T0 - 9, 3.0), ("A", T0 + 5, 3.0),
             ("A", T0 + 9, 4.0), ("A", T0 + 40 * day, 4.0), ("B", T0, None), ("B", T0 + 1, 9.0), ("C", T0, None), ("B", T0 + 1, 9.0)]
    got = prices.prices_at(candles, spark.createDataFrame([a[:2] for a in asked], "name string, at_ms long"))
    assert sorted((r["name"], r["at_ms"], str(r["close"])) for r in got.collect()) == sorted({(n, t, str(c)) for n, t, c in asked})


def test_old_candles_move_to_the_archive_in_one_step(spark, tmp_path, monkeypatch):
    """BUSDT stopped three days ago; reports of the last day read two days of candles and its last one."""
    rows = [candle("AUSDT", a, (5 + a % 3) * MILLION) for a in range(0, 1500)] + [candle("BUSDT", a, MILLION) for a in range(1400, 1420)]
    rows += rows[-1:] + [(None, "AUSDT", None, 1.0, 1.0, 1.0, 1.0, 1.0, None)]
    candles = candles_df(spark, rows)
    job, write = ticks.TickJob(candles, str(tmp_path), leaderboard=False), segments._write

    def broken(df, target, schema, by):
        if target.endswith(segments.REWRITTEN):
            raise RuntimeError("stopped by the test")
        write(df, target, schema, by)

    monkeypatch.setattr(segments, "_write", broken)
    with pytest.raises(RuntimeError):
        job.retire(spark)
    assert job.store(spark).count() == len(rows) and store.archive(spark, job.root).isEmpty()
    monkeypatch.setattr(segments, "_write", write)
    for _ in range(2):
        job.retire(spark)
        kept = {(r["name"], r["open_time_ms"]) for r in job.store(spark).collect()}
        # At BUSDT's last open time AUSDT's candle is judged too.
        assert kept == {("AUSDT", open_ms(a)) for a in [*range(961), 1400]} | {("BUSDT", open_ms(1400))}
        assert store.archive(spark, job.root).count() == len(rows) - 963

    # A candle that lands again is not stored anew; one that was missing is, but old reports stay.
    job.process(responses(spark, [(1, "AUSDT", 1450, MILLION), (2, "BUSDT", 1390, MILLION), (3, "AUSDT", -1, 90 * MILLION)]), 0)
    assert sorted(r["open_time_ms"] for r in job.ticks(spark).collect()) == [open_ms(1390), open_ms(-1)]
    assert [r["as_of_ms"] for r in job.alert_view(spark).collect()] == [close_ms(-1) + 5001]
    times = spark.createDataFrame([(close_ms(a) + 5001,) for a in (0, 100, 479)], "as_of_ms long")
    assert sorted(map(tuple, backtest.candidates_at(job.landed(spark), times).collect())) == sorted(
        map(tuple, backtest.candidates_at(candles, times).collect()))
