"""Futures snapshots: perpetual contracts of each hourly refresh.

A refresh lands one or more response pages within the last second of an
hour. The stored snapshot keeps six fields of each perpetual contract, with
missing numbers as 0.0 and a missing name as ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators.candles import rank_rows
from candlewick.sources.payloads import newest_readable, perpetual_elements, snapshot_responses

HOUR_MS = 3_600_000

# Stored column <- payload field.
STORED_FIELDS = [
    ("last", "last"),
    ("change_1h", "change1h"),
    ("change_24h", "change24h"),
    ("volume", "volumeUsd24h"),
    ("oi", "openInterestUsd"),
]
PERPETUAL_COLUMNS = ["name", "last", "change1h", "change24h", "volumeUsd24h", "openInterestUsd"]


def filter_perpetual(decoded: DataFrame) -> DataFrame:
    """Contracts whose ``perpetual`` is true; false, null and absent drop."""
    return decoded.where(F.col("perpetual") == F.lit(True)) \
        .select("response_id", "snapshot_ms", "pos", *PERPETUAL_COLUMNS)


def stored_columns() -> list[Column]:
    """The snapshot's stored columns from payload fields, absent as zero."""
    return [F.coalesce(F.col("name"), F.lit("")).alias("name")] + [
        F.coalesce(F.col(src), F.lit(0.0)).alias(dst) for dst, src in STORED_FIELDS]


def project_snapshot(perpetual: DataFrame) -> DataFrame:
    """``response_id, snapshot_ms, pos, name, last, change_1h, change_24h, volume, oi``."""
    return perpetual.select("response_id", "snapshot_ms", "pos", *stored_columns())


def scan_snapshot(futures_snapshots: DataFrame) -> DataFrame:
    """Every stored snapshot row of every response, with its 1-based ``id``."""
    return perpetual_elements(futures_snapshots).select(
        "response_id", "snapshot_ms", "id", *stored_columns())


def snapshot_hour(ms: Column) -> Column:
    return (F.floor(ms / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("long")


def hourly_snapshots(futures_snapshots: DataFrame) -> DataFrame:
    """One stored snapshot per hour: ``snapshot_hour`` plus the snapshot columns.

    Within an hour a contract appears on every page it is listed on; the
    element from the greatest (fetched_ms, response_id), then the later
    position, is kept. Partial aggregation keeps a contract listed on every
    page from gathering its copies before the shuffle.
    """
    rows = perpetual_elements(futures_snapshots).select(
        snapshot_hour(F.col("snapshot_ms")).alias("snapshot_hour"),
        "snapshot_ms", "response_id", "pos", "id", *stored_columns())
    value_cols = [dst for dst, _ in STORED_FIELDS]
    chosen = F.max(F.struct("snapshot_ms", "response_id", "pos", "id", *value_cols)).alias("_pick")
    return (rows.groupBy("snapshot_hour", "name").agg(chosen)
            .select("snapshot_hour", F.col("_pick.snapshot_ms").alias("snapshot_ms"),
                    F.col("_pick.id").alias("id"), "name",
                    *[F.col(f"_pick.{c}").alias(c) for c in value_cols]))


def newest_snapshot_hour(futures_snapshots: DataFrame) -> int | None:
    """Start of the newest hour that has a decodable response."""
    return newest_readable(futures_snapshots, snapshot_responses, HOUR_MS)


def current_snapshot(futures_snapshots: DataFrame) -> tuple[int | None, DataFrame]:
    """The newest hour and its stored snapshot (columns of ``schemas.SNAPSHOT``)."""
    hour = newest_snapshot_hour(futures_snapshots)
    spark = futures_snapshots.sparkSession
    if hour is None:
        return None, schemas.empty_frame(spark, schemas.SNAPSHOT)
    that_hour = futures_snapshots.where(
        (F.col("fetched_ms") >= F.lit(hour)) & (F.col("fetched_ms") < F.lit(hour + HOUR_MS)))
    return hour, hourly_snapshots(that_hour).select(*schemas.SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- rankings

RANKABLE = ("last", "change_1h", "change_24h", "volume")
DIRECTIONS = ("DESC", "ASC")
HORIZONS = {1: "change_1h", 24: "change_24h"}


def _order(column: str, direction: str) -> list[Column]:
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be 'DESC' or 'ASC', not {direction!r}")
    key = F.col(column).desc() if direction == "DESC" else F.col(column).asc()
    return [key, F.col("name").asc()]


def top_k_by_column(snapshot: DataFrame, column: str, direction: str, n: int,
                    partition: list[str] | None = None) -> DataFrame:
    """Top or bottom ``n`` contracts by ``column``: ``(rank, name, value)`` first."""
    if column not in RANKABLE:
        raise ValueError(f"column must be one of {RANKABLE}, not {column!r}")
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, not {n!r}")
    ranked = rank_rows(snapshot, _order(column, direction), n, partition)
    return ranked.withColumn("value", F.col(column))


def top_movers(snapshot: DataFrame, horizon_h: int, n: int, direction: str,
               partition: list[str] | None = None) -> DataFrame:
    """Top ``n`` gainers ('DESC') or losers ('ASC') over 1 or 24 hours.

    Rows are not filtered by sign, so in a rising market the losers are the
    smallest gainers. Output: ``rank, name, last, change_1h, change_24h``.
    """
    if horizon_h not in HORIZONS:
        raise ValueError(f"horizon_h must be 1 or 24, not {horizon_h!r}")
    ranked = top_k_by_column(snapshot, HORIZONS[horizon_h], direction, n, partition)
    keys = partition or []
    return ranked.select(*keys, "rank", "name", "last", "change_1h", "change_24h")


def top_snapshot_volume(snapshot: DataFrame, n: int = 10,
                        partition: list[str] | None = None) -> DataFrame:
    """Top ``n`` contracts by 24-hour USD volume: ``rank, name, last, volume``."""
    ranked = top_k_by_column(snapshot, "volume", "DESC", n, partition)
    keys = partition or []
    return ranked.select(*keys, "rank", "name", "last", "volume")
