"""The four report texts against texts written by hand."""

from __future__ import annotations

import pytest

from candlewick.plans import jobs, render

SPIKES = """\
Binance Unusual Volume 3*sd
      name     3min_vol(M)    avg50_vol(M) 
     AUSDT        12.5000         1.2500 
1000LONGNAMEUSDT         0.0001         0.0000 
"""
TOP_VOLUME = """\
Binance Top 10 Volume
      name  volume in M        close 
     AUSDT    1234.5678       0.5000 
     BUSDT       2.0000         null 
"""
GAINERS = """\
FTX Top 5 Gains 1H
        name       last       1hChange%      24hChange% 
      A-PERP     2.0000         1.0000%        -2.5000% 
"""
SNAPSHOT_VOLUME = """\
FTX Top 10 Volume
        name         last  volume in M 
      A-PERP       2.0000         3.25M 
"""


def one_text(spark, rows, schema, with_line, head):
    lines = with_line(spark.createDataFrame(rows, schema)).selectExpr("1L as as_of_ms", "rank", "line")
    return render.assemble(lines, spark.range(1, 2).toDF("as_of_ms"), ["as_of_ms"], ["rank"], head).first()["text"]


def test_spike_text(spark):
    rows = [(2, "1000LONGNAMEUSDT", 100.0, 49.0), (1, "AUSDT", 12_500_000.0, 1_250_000.0)]
    head = render.spike_title() + render.SPIKE_HEADER
    schema = "rank int, name string, volume double, avg_vol double"
    assert one_text(spark, rows, schema, render.with_spike_line, head) == SPIKES
    assert one_text(spark, [], schema, render.with_spike_line, head) == "".join(SPIKES.splitlines(True)[:2])


def test_top_volume_text(spark):
    rows = [(1, "AUSDT", 1_234_567_800.0, 0.5), (2, "BUSDT", 2_000_000.0, None)]
    assert one_text(spark, rows, "rank int, name string, sum_volume double, close double", render.with_top_volume_line,
                    render.top_volume_title() + render.TOP_VOLUME_HEADER) == TOP_VOLUME


SNAPSHOT = "name string, last double, change_1h double, change_24h double, volume double"


@pytest.mark.parametrize("text, expected", [
    (lambda spark, rows: jobs.movers_text(spark, 0, rows, 1, 5, "DESC"), GAINERS),
    (lambda spark, rows: jobs.snapshot_volume_text(spark, 0, rows), SNAPSHOT_VOLUME),
])
def test_snapshot_texts(spark, text, expected):
    row = ("A-PERP", 2.0, 0.01, -0.025, 3_250_000.0)
    assert text(spark, spark.createDataFrame([row], SNAPSHOT)).first()["text"] == expected
    assert text(spark, spark.createDataFrame([], SNAPSHOT)).first()["text"] == "".join(expected.splitlines(True)[:2])
