"""Hourly futures digest as a stream over landed futures-list responses.

Each micro-batch appends the perpetual elements of its decodable responses to
an element store, then, for every hour the batch touched, rebuilds that
hour's snapshot from all of the hour's stored pages, delivers the hour's
digest message, and replaces the stored snapshot table when the newest hour
changed. Element rows are keyed by (response_id, pos), so a replayed batch
or a resent response leaves every hour's snapshot unchanged; the outbox keeps
the last message per hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick import schemas
from candlewick.functions.text import fence
from candlewick.operators import snapshot
from candlewick.plans import digest, render
from candlewick.session import reliable
from candlewick.sources import payloads, segments, tables
from candlewick.streaming import landing

ELEMENTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("snapshot_ms", T.LongType()),
    T.StructField("snapshot_hour", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("id", T.LongType()),
] + [f for f in schemas.SNAPSHOT.fields if f.name not in ("snapshot_ms", "id")]
    + [T.StructField("snapshot_day", T.LongType())])
DAY_MS = 86_400_000

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("snapshot_hour", T.LongType()),
])


@dataclass
class DigestJob:
    root: str
    venue: str = render.SNAPSHOT_VENUE

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    def elements(self, spark: SparkSession, days: list[int] | None = None) -> DataFrame:
        """Stored perpetual elements, once per (response_id, pos).

        The store is partitioned by snapshot day; ``days`` limits the read to
        those partitions (all rows of an hour share its day).
        """
        rows = segments.read(spark, f"{self.root}/elements", ELEMENTS)
        if days is not None:
            rows = rows.where(F.col("snapshot_day").isin(days))
        return rows.dropDuplicates(["response_id", "pos"])

    def hourly(self, spark: SparkSession, hours: DataFrame | None = None) -> DataFrame:
        """Each hour's snapshot: the latest page's element per contract."""
        if hours is None:
            rows = self.elements(spark)
        else:
            days = sorted({int(r[0]) // DAY_MS for r in hours.select("snapshot_hour").distinct().collect()})
            rows = self.elements(spark, days).join(hours, "snapshot_hour", "left_semi")
        picked = F.max(F.struct("snapshot_ms", "response_id", "pos", "id", "last", "change_1h",
                                "change_24h", "volume", "oi")).alias("_p")
        return (rows.groupBy("snapshot_hour", "name").agg(picked)
                .select("snapshot_hour", F.col("_p.snapshot_ms").alias("snapshot_ms"),
                        F.col("_p.id").alias("id"), "name",
                        *[F.col(f"_p.{c}").alias(c) for c in ("last", "change_1h", "change_24h", "volume", "oi")]))

    def newest_hour(self, spark: SparkSession) -> int | None:
        seen = segments.read(spark, f"{self.root}/responses", RESPONSES)
        return seen.agg(F.max("snapshot_hour")).collect()[0][0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = reliable(payloads.snapshot_responses(batch).select(
            "response_id", snapshot.snapshot_hour(F.col("fetched_ms")).alias("snapshot_hour")))
        if counted.isEmpty():
            return
        segments.append(self._element_rows(batch), f"{self.root}/elements", ELEMENTS, "snapshot_day")
        segments.append(counted, f"{self.root}/responses", RESPONSES)
        touched = counted.select("snapshot_hour").distinct()
        hourly = reliable(self.hourly(spark, touched))
        texts = digest.digest_texts(hourly, touched, self.venue)
        tables.deliver(texts.select(F.lit("snapshot_digest").alias("report"),
                                    F.col("snapshot_hour").alias("as_of_ms"), F.lit(True).alias("markdown"),
                                    fence(F.col("text"), True).alias("text")), self.outbox)
        newest = self.newest_hour(spark)
        if touched.where(F.col("snapshot_hour") == F.lit(newest)).isEmpty():
            return
        current = hourly.where(F.col("snapshot_hour") == F.lit(newest)).select(*schemas.SNAPSHOT_COLUMNS)
        tables.replace_table(current, f"{self.root}/snapshot", schemas.SNAPSHOT)

    @staticmethod
    def _element_rows(batch: DataFrame) -> DataFrame:
        perpetual = payloads.perpetual_elements(batch)
        return perpetual.select(
            "response_id", "snapshot_ms", snapshot.snapshot_hour(F.col("snapshot_ms")).alias("snapshot_hour"),
            "pos", "id", *snapshot.stored_columns(),
            F.floor(F.col("snapshot_ms") / F.lit(DAY_MS)).cast("long").alias("snapshot_day"))

    def compact(self, spark: SparkSession) -> None:
        """Rewrite the small files of the stored tables into few; elements and responses stored twice become one."""
        segments.rewrite(spark, f"{self.root}/elements", ELEMENTS, "snapshot_day",
                         merge=lambda rows: rows.dropDuplicates(["response_id", "pos"]))
        segments.rewrite(spark, f"{self.root}/responses", RESPONSES, merge=DataFrame.distinct)
        tables.compact_deliveries(spark, self.outbox)

    def sections(self, spark: SparkSession) -> DataFrame:
        return digest.digest_sections(self.hourly(spark))

    def current_snapshot(self, spark: SparkSession) -> DataFrame:
        return tables.read_table(spark, f"{self.root}/snapshot", schemas.SNAPSHOT)


def start(job: DigestJob, spark: SparkSession, landing_dir: str, checkpoint_dir: str, **options) -> StreamingQuery:
    """Start the digest stream over ``landing_dir``; the options are those of :func:`landing.start`."""
    return landing.start(job.process, schemas.FUTURES_SNAPSHOTS, spark, landing_dir, checkpoint_dir, **options)
