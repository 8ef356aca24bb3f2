"""Streams over landing folders, read in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Most landed bytes in one micro-batch; a backlog runs in several.
BATCH_BYTES = 1 << 30


def start(process: Callable[[DataFrame, int], None], schema: T.StructType, spark: SparkSession, landing_dir: str,
          checkpoint_dir: str, file_glob: str | None = None, available_now: bool = True,
          max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> StreamingQuery:
    """Run ``process`` on every batch of files that land in a folder.

    ``file_glob`` picks files by name; without it all of the folder's files are
    read but hidden ones. A batch takes at most ``max_files_per_trigger`` files
    if that is given, else files of at most ``max_bytes_per_trigger``.
    ``available_now`` stops when everything that has landed is read.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
