"""Column functions: exact printf formatting, time conversion, power, keyed random."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.functions import columns as fn
from candlewick.functions.text import fence, text, with_fixed


def test_fixed_matches_c_printf_on_near_ties(spark):
    values = [1.0005, 2.675, 0.03125, 0.125, 9.99995, 99999.99995, 1e-9, -1e-9, 5e-5, 0.5, 1.5, 2.5, 123.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for d in (4, 2, 0):
        got = [r.s for r in with_fixed(df, {"s": ("x", 0, d)}).collect()]
        assert got == ["%.*f" % (d, v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e13, max_value=1e13, allow_nan=False), min_size=1, max_size=40))
def test_fixed_matches_python_formatting(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r.s for r in with_fixed(df, {"s": ("x", 14, 4)}).collect()]
    want = ["%14.4f" % (0.0 if v == 0 else v) for v in values]
    assert got == want


def test_null_nan_and_wide_values(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), "averyveryverylongname")], "x double, s string")
    rows = with_fixed(df, {"f": ("x", 8, 2)}).select("f", text("s", 10).alias("t")).collect()
    assert [(r.f, r.t) for r in rows] == [("    null", "      null"), ("     nan", "averyveryverylongname")]


def test_fence(spark):
    got = spark.range(1).select(fence(F.lit("a\nb"), True).alias("y"), fence(F.lit("a"), False).alias("n")).first()
    assert (got.y, got.n) == ("``` a\nb ```", "a")


def test_epoch_to_time_truncates_to_the_second(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(fn.epoch_to_time(F.lit(1706745599999)).cast("long").alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1706745599
    as_utc = spark.range(1).select(fn.epoch_to_time(F.lit(1706745599999)).alias("t")).first().t
    assert as_utc == datetime.datetime(2024, 1, 31, 23, 59, 59)


def test_int_pow(spark):
    rows = spark.createDataFrame([(2, 10), (2, -1), (2, 64), (3, 0)], "x long, y long") \
        .select(fn.int_pow("x", "y").alias("p")).collect()
    assert [r.p for r in rows] == [1024, 0, None, 1]


def test_rand63_is_repeatable_and_in_range(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "key")
    a = {r.key: r.r for r in df.repartition(7).select("key", fn.rand63("key", 42).alias("r")).collect()}
    b = {r.key: r.r for r in df.repartition(3).select("key", fn.rand63("key", 42).alias("r")).collect()}
    c = {r.key: r.r for r in df.select("key", fn.rand63("key", 43).alias("r")).collect()}
    assert a == b and a != c
    assert all(0 <= v < 2 ** 63 for v in a.values())
    # Roughly uniform: the top bit splits the keys about evenly.
    high = sum(1 for v in a.values() if v >= 2 ** 62)
    assert 2200 < high < 2800


def test_scaling(spark):
    got = spark.range(1).select(fn.millions(F.lit(2_500_000.0)).alias("m"), fn.percent(F.lit(0.0125)).alias("p")).first()
    assert (got.m, got.p) == (2.5, 1.25)


def test_fixed_is_exact_for_large_numbers(spark):
    values = [100000000000000.015625, 562949953421311.96875, 4503599627370497.5, 2.0 ** 62, -1e15 - 0.125]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    rows = with_fixed(frame, {"four": ("v", 1, 4), "one": ("v", 1, 1), "none": ("v", 1, 0)}).orderBy("i").collect()
    assert [(r.four, r.one, r.none) for r in rows] == [("%.4f" % v, "%.1f" % v, "%.0f" % v) for v in values]
