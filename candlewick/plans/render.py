"""Text reports: a title, a column header and one fixed-width line per row.

Lines are built with the exact printf-style helpers of
``candlewick.functions.text``. A report's lines are gathered per report
time in rank order; a report time without rows still gets its title and
header, because the lines are left-joined to the list of report times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import millions, percent
from candlewick.functions.text import text, with_fixed

# Title prefixes of the two venues' reports: candles come from the first
# venue, futures snapshots from the second.
CANDLE_VENUE = "Binance"
SNAPSHOT_VENUE = "FTX"

SPIKE_HEADER = "%10s %15s %15s \n" % ("name", "3min_vol(M)", "avg50_vol(M)")
TOP_VOLUME_HEADER = "%10s %12s %12s \n" % ("name", "volume in M", "close")
MOVERS_HEADER = "%12s %10s %14s%% %14s%% \n" % ("name", "last", "1hChange", "24hChange")
SNAPSHOT_VOLUME_HEADER = "%12s %12s %12s \n" % ("name", "last", "volume in M")


def spike_title(venue: str = CANDLE_VENUE) -> str:
    return f"{venue} Unusual Volume 3*sd\n"


def top_volume_title(venue: str = CANDLE_VENUE) -> str:
    return f"{venue} Top 10 Volume\n"


def movers_title(venue: str, horizon_h: int, n: int, direction: str) -> str:
    word = {"DESC": "Gains", "ASC": "Loss"}[direction]
    return f"{venue} Top {n} {word} {horizon_h}H\n"


def snapshot_volume_title(venue: str = SNAPSHOT_VENUE) -> str:
    return f"{venue} Top 10 Volume\n"


def _line(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _drop(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def with_spike_line(df: DataFrame, out: str = "line") -> DataFrame:
    """Add ``%10s %14.4f %14.4f \n`` of name, volume and baseline in millions."""
    f = with_fixed(df, {"_vol": (millions("volume"), 14, 4), "_avg": (millions("avg_vol"), 14, 4)})
    return _drop(f.withColumn(out, _line(text("name", 10), " ", F.col("_vol"), " ", F.col("_avg"), " \n")),
                 "_vol", "_avg")


def with_top_volume_line(df: DataFrame, out: str = "line") -> DataFrame:
    """Add ``%10s %12.4f %12.4f \n`` of name, volume in millions and close."""
    f = with_fixed(df, {"_vol": (millions("sum_volume"), 12, 4), "_close": ("close", 12, 4)})
    return _drop(f.withColumn(out, _line(text("name", 10), " ", F.col("_vol"), " ", F.col("_close"), " \n")),
                 "_vol", "_close")


def with_movers_line(df: DataFrame, out: str = "line") -> DataFrame:
    """Add ``%12s %10.4f %14.4f%% %14.4f%% \n`` of name, last and both changes."""
    f = with_fixed(df, {"_last": ("last", 10, 4), "_c1": (percent("change_1h"), 14, 4),
                        "_c24": (percent("change_24h"), 14, 4)})
    line = _line(text("name", 12), " ", F.col("_last"), " ", F.col("_c1"), "% ", F.col("_c24"), "% \n")
    return _drop(f.withColumn(out, line), "_last", "_c1", "_c24")


def with_snapshot_volume_line(df: DataFrame, out: str = "line") -> DataFrame:
    """Add ``%12s %12.4f %12.2fM \n`` of name, last and volume in millions."""
    f = with_fixed(df, {"_last": ("last", 12, 4), "_vol": (millions("volume"), 12, 2)})
    return _drop(f.withColumn(out, _line(text("name", 12), " ", F.col("_last"), " ", F.col("_vol"), "M \n")),
                 "_last", "_vol")


def assemble(lines: DataFrame, keys: DataFrame, key_cols: list[str], order: list[str],
             head: str | Column) -> DataFrame:
    """One text per key row: ``head`` then the key's lines sorted by ``order``.

    ``lines`` holds ``key_cols``, the ``order`` columns and ``line``; ``keys``
    lists every key that gets a message, with or without lines.
    """
    ordered = F.struct(*[F.col(c) for c in order], F.col("line").alias("line"))
    gathered = (lines.groupBy(*key_cols)
                .agg(F.array_sort(F.collect_list(ordered)).alias("_lines"))
                .select(*key_cols, F.array_join(F.transform("_lines", lambda x: x.getField("line")), "")
                        .alias("_body")))
    head_col = F.lit(head) if isinstance(head, str) else head
    return (keys.select(*key_cols).distinct()
            .join(gathered, key_cols, "left")
            .select(*key_cols, F.concat(head_col, F.coalesce(F.col("_body"), F.lit(""))).alias("text")))
