"""Run a configured monitor by name and return its final type totals.

The settings row chooses the source (archive folder, feed lines or topic messages), the
header to drop, the fire filter and the order of the totals. Final totals equal what the
streaming monitor holds after its last batch, so they are computed here in one batch
aggregation over the whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.operators import aggregates, ingest, ordering
from callwatch.sources.archive import read_archive_lines
from callwatch.sources.tables import (
    CALL_LINES,
    FEED_LINES,
    TOPIC_RECORDS,
    MonitorSettings,
    monitor_names,
    monitor_settings,
    read_table,
)


def source_lines(spark: SparkSession, table_dir: str, settings: MonitorSettings,
                 archive_root: str | None = None) -> DataFrame:
    """``value`` lines of the monitor's source.

    An archive monitor reads its ``path`` under ``archive_root`` when given, else the
    stored archive lines.
    """
    if settings.source == "archive":
        if archive_root is not None:
            folder = f"{archive_root.rstrip('/')}/{(settings.path or '').strip('/')}"
            return read_archive_lines(spark, folder, archive_root).select("value")
        return read_table(spark, table_dir, CALL_LINES).select("value")
    if settings.source == "feed":
        return read_table(spark, table_dir, FEED_LINES).select("value")
    if settings.source == "topic":
        messages = read_table(spark, table_dir, TOPIC_RECORDS)
        if settings.topic:
            messages = messages.where(F.col("topic") == settings.topic)
        return ingest.message_values(messages, keep=()).select(F.col("value_text").alias("value"))
    raise ValueError(f"unknown source {settings.source!r} of monitor {settings.monitor_name!r}")


def _unranked_totals(lines: DataFrame, settings: MonitorSettings) -> DataFrame:
    """``monitor_name, call_type, n_calls`` plus ``_key``, the monitor's primary order."""
    calls = ingest.prepare_calls(lines, settings.header_line, settings.fire_only)
    totals = aggregates.type_frequency(calls)
    key = -F.col("n_calls") if settings.sort_by_frequency else F.lit(0).cast("long")
    return totals.select(F.lit(settings.monitor_name).alias("monitor_name"), "call_type", "n_calls",
                         key.cast("long").alias("_key"))


def _ranked(totals: DataFrame) -> DataFrame:
    order = [F.col("_key").asc(), F.col("call_type").asc_nulls_first()]
    return ordering.with_block_position(totals, "monitor_name", order).select(
        "monitor_name", "position", "call_type", "n_calls")


def monitor_totals(lines: DataFrame, settings: MonitorSettings) -> DataFrame:
    """``monitor_name, position, call_type, n_calls`` for one monitor's lines."""
    return _ranked(_unranked_totals(lines, settings))


def run_monitor(spark: SparkSession, table_dir: str, name: str, archive_root: str | None = None) -> DataFrame:
    """Final totals of the named monitor; an unknown name raises ``UnknownMonitor``."""
    settings = monitor_settings(spark, table_dir, name)
    return monitor_totals(source_lines(spark, table_dir, settings, archive_root), settings)


def run_all_monitors(spark: SparkSession, table_dir: str, archive_root: str | None = None) -> DataFrame:
    """Final totals of every configured monitor, one block of rows per monitor name,
    ranked in one pass."""
    totals = None
    for name in monitor_names(spark, table_dir):
        settings = monitor_settings(spark, table_dir, name)
        block = _unranked_totals(source_lines(spark, table_dir, settings, archive_root), settings)
        totals = block if totals is None else totals.unionByName(block)
    return _ranked(totals)


def configured_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final totals of every configured monitor over the stored source tables."""
    return run_all_monitors(spark, table_dir)
