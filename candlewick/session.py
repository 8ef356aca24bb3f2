"""Spark session helpers and the shared folder that jobs write into."""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every candlewick session relies on: UTC so that epoch
# conversions never depend on the machine, adaptive execution so that
# shuffle partition counts and skewed joins are re-planned at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "candlewick", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder, shared by every executor, where jobs keep their tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session may
    leave that unset; it gets a fresh local folder. On a cluster that would
    lose data, as executors do not share the driver's folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
    local = tempfile.mkdtemp(prefix="candlewick-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder.

    Jobs write their stored tables here, so a run never replaces files it
    did not make itself.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(shared_dir(spark), "candlewick", job,
                        f"run-{stamp}-{uuid.uuid4().hex[:12]}")


def reliable(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder, made ready first.

    Checkpointing cuts the lineage and keeps the rows in storage every
    executor can read, so a lost executor never forces a long recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
