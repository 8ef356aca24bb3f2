"""Column helpers: time conversion, report units, integer power, keyed random."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_time(ms: str | Column) -> Column:
    """Epoch milliseconds to a UTC instant truncated to the whole second.

    ``timestamp_seconds`` builds an instant, so the result does not depend on
    the session time zone; NULL stays NULL.
    """
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def lookback_cutoff(as_of: str | Column, lookback_s: int) -> Column:
    """Report time minus a lookback, as a UTC instant truncated to the second."""
    return epoch_to_time(as_of) - F.make_dt_interval(secs=F.lit(int(lookback_s)))


def millions(c: str | Column) -> Column:
    """Quote volume in millions, as the reports print it."""
    return _col(c) / F.lit(MILLION)


def percent(c: str | Column) -> Column:
    """A fraction (0.01) as percent (1.0)."""
    return _col(c) * F.lit(100.0)


def int_pow(x: str | Column, y: str | Column) -> Column:
    """Integer power computed in floating point and truncated toward zero.

    ``int_pow(2, -1)`` is 0; results past 2^53 can be inexact; a result that
    does not fit a BIGINT is NULL.
    """
    power = F.pow(_col(x).cast("double"), _col(y).cast("double"))
    # A double just past the range would saturate in the cast, so the range is checked first.
    return F.when((power >= F.lit(-2.0 ** 63)) & (power < F.lit(2.0 ** 63)), power.cast("long"))


def rand63(key: str | Column, seed: int) -> Column:
    """A pseudo-random integer in [0, 2^63) keyed by ``key`` and ``seed``.

    The value is a hash of the key, so it is the same on every run, under any
    partitioning and after task retries, unlike ``rand()``.
    """
    return F.shiftrightunsigned(F.xxhash64(_col(key), F.lit(int(seed)).cast("long")), 1)
