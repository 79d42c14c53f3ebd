"""Timeliness of the archive: when calls happened against when their files arrived.

Some export files are uploaded long after their calls, and some calls are days older
than the file that carries them. These jobs read each call's time (both export shapes)
and compare it with its file's upload time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.functions.times import call_time, time_shape
from callwatch.plans.archive import valid_lines
from callwatch.plans.sources import source_calls

# A file counts as uploaded late when its median call is older than this at upload.
LATE_AFTER_HOURS = 24


def upload_lag(spark: SparkSession, table_dir: str, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per archive file: valid calls, calls with a readable time, the oldest and newest
    call time, the upload time, the median lag in hours from a call to the upload, and
    whether the file came late (median lag above ``late_after_hours``).

    A late export carries weeks of calls, so its newest call can still be recent; the
    median says whether most of its calls were old at upload. The median runs per file,
    a group bounded by the export size. Files without a readable call time have a null
    lag and are not late.
    """
    calls = valid_lines(spark, table_dir, keep=("file_name", "file_time")).withColumn(
        "_t", call_time(F.col("date_time")))
    lag_seconds = F.timestamp_diff("SECOND", F.col("_t"), F.col("file_time"))
    per_file = calls.groupBy("file_name").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count("_t").alias("n_dated"),
        F.min("_t").alias("oldest_call_time"),
        F.max("_t").alias("newest_call_time"),
        F.median(lag_seconds).alias("_median_lag"),
    )
    lag = F.col("_median_lag") / F.lit(3600.0)
    return per_file.select(
        "file_name", "file_time", "n_calls", "n_dated", "oldest_call_time", "newest_call_time",
        lag.alias("median_lag_hours"),
        F.coalesce(lag > F.lit(late_after_hours), F.lit(False)).alias("is_late"),
    )


def time_formats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid calls per source and shape of their time text (iso, us, empty, other),
    with how many of them read as a valid time."""
    calls = source_calls(spark, table_dir)
    return calls.groupBy("source", time_shape(F.col("date_time")).alias("time_shape")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(call_time(F.col("date_time"))).alias("n_valid_times"),
    )
