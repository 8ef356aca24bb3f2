"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import reliable

# Most rows that are shipped to every task. The sides joined here have one row
# per symbol, so this holds far more than any venue lists; the planner chooses
# the join for a larger side.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df``, computed once, and marked for broadcast when it has at most ``max_rows`` rows.

    The rows are checkpointed in the shared folder, so the join neither
    recomputes them nor loses them with an executor.
    """
    rows = reliable(df)
    # Fresh column identities: the caller usually joins this back to the
    # frame it was derived from.
    side = rows.select([F.col(c).alias(c) for c in rows.columns])
    return F.broadcast(side) if rows.count() <= max_rows else side


@dataclass
class KeySet:
    """The distinct values of one column, computed once and reused by filters."""

    frame: DataFrame  # column ``_key``
    lowest: int | None
    highest: int | None

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> "KeySet":
        distinct = keys.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        frame = broadcast_if_bounded(distinct)
        span = frame.agg(F.min("_key"), F.max("_key")).first()
        return cls(frame, span[0], span[1])

    def filter(self, df: DataFrame, column: str, keep: bool) -> DataFrame:
        """Rows whose ``column`` is in the set (``keep``) or is another value; NULL is neither.

        The set's range is also a plain filter, with which the Parquet scan
        skips row groups.
        """
        same = F.col(column) == F.col("_key")
        if not keep:
            return df.where(F.col(column).isNotNull()).join(self.frame, same, "left_anti")
        if self.lowest is None:
            return df.where(F.lit(False))
        inside = (F.col(column) >= F.lit(self.lowest)) & (F.col(column) <= F.lit(self.highest))
        return df.where(inside).join(self.frame, same, "left_semi")
