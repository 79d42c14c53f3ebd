"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "callwatch", checkpoint_dir: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the call jobs are tuned for.

    ``checkpoint_dir`` is the folder for checkpoints and intermediate tables; on a cluster it
    must be shared by all executors. Master and shuffle partitions stay as Spark is
    configured unless given. AQE stays on so shuffle partitions coalesce for the small type
    aggregates and skewed joins are split at run time; the UI is off because the jobs run
    unattended.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    given = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions,
             "spark.checkpoint.dir": checkpoint_dir}
    for key, value in ({k: v for k, v in given.items() if v is not None} | (conf or {})).items():
        builder = builder.config(key, str(value))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``, or the checkpoint folder set on its context.
    A session that runs on this machine alone gets a temporary one when it has neither;
    on a cluster that is an error, since executors would not share such a folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[[^,\]]*(,[^,\]]*)?\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="callwatch-"))
        configured = context.getCheckpointDir()
    return configured.rstrip("/")
