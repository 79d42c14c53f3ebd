"""Batch jobs over the stored live-feed lines (``feed_lines``).

A feed line belongs to the micro-batch starting at its receive time rounded down to a
multiple of the monitor's interval, which is how a processing-time trigger of that
interval cuts the live feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.operators import aggregates, ingest
from callwatch.sources.tables import FEED_LINES, monitor_settings, read_table

FEED_MONITOR = "feed_monitor"


def feed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, FEED_LINES)


def batch_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per feed micro-batch: lines received, valid calls and malformed lines."""
    settings = monitor_settings(spark, table_dir, FEED_MONITOR)
    lines = feed_lines(spark, table_dir).select(
        aggregates.interval_start(F.col("recv_time"), settings.batch_interval_ms).alias("batch_start"), "value"
    )
    parsed = ingest.parse_calls(lines, keep=("batch_start",))
    return parsed.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("is_malformed")).alias("n_calls"),
        F.count_if(F.col("is_malformed")).alias("n_rejected"),
    )
