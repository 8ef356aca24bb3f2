"""The hourly futures digest: three ranked sections of each hour's snapshot.

Section 1 holds the ten contracts with the largest 24-hour volume, section 2
the five with the largest one-hour change and section 3 the five with the
smallest (no filter on sign); ties go by name. Rankings are per-hour window
limits, so any number of hours is ranked in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import snapshot
from candlewick.plans import render

HOUR_KEY = ["snapshot_hour"]
SECTION_COLUMNS = ["snapshot_hour", "section", "rank", "name", "last", "change_1h", "change_24h", "volume"]


def digest_sections(hourly: DataFrame) -> DataFrame:
    """``snapshot_hour, section, rank, name, last, change_1h, change_24h, volume``."""
    by_volume = snapshot.top_k_by_column(hourly, "volume", "DESC", 10, HOUR_KEY).withColumn("section", F.lit(1))
    gainers = snapshot.top_k_by_column(hourly, "change_1h", "DESC", 5, HOUR_KEY).withColumn("section", F.lit(2))
    losers = snapshot.top_k_by_column(hourly, "change_1h", "ASC", 5, HOUR_KEY).withColumn("section", F.lit(3))
    return (by_volume.unionByName(gainers).unionByName(losers)
            .select(*SECTION_COLUMNS)
            .withColumn("rank", F.col("rank").cast("int")))


def digest_texts(hourly: DataFrame, hours: DataFrame, venue: str = render.SNAPSHOT_VENUE) -> DataFrame:
    """One digest message for each of ``hours``, even one without contracts: ``snapshot_hour, text``."""
    sections = digest_sections(hourly)
    heads = {
        1: render.snapshot_volume_title(venue) + render.SNAPSHOT_VOLUME_HEADER,
        2: render.movers_title(venue, 1, 5, "DESC") + render.MOVERS_HEADER,
        3: render.movers_title(venue, 1, 5, "ASC") + render.MOVERS_HEADER,
    }
    volume_lines = render.with_snapshot_volume_line(sections.where(F.col("section") == 1))
    mover_lines = render.with_movers_line(sections.where(F.col("section") > 1))
    lines = volume_lines.unionByName(mover_lines).select("snapshot_hour", "section", "rank", "line")
    # Every hour gets all three section heads, even when a section is empty.
    head_rows = hours.select("snapshot_hour", F.explode(F.array(*[
        F.struct(F.lit(s).alias("section"), F.lit(0).alias("rank"), F.lit(h).alias("line"))
        for s, h in heads.items()])).alias("h")).select("snapshot_hour", "h.section", "h.rank", "h.line")
    return render.assemble(lines.unionByName(head_rows), hours, HOUR_KEY, ["section", "rank"], "")
