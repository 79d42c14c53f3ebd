"""Stored call tables and the monitor settings.

A table folder holds one Parquet table per name: ``call_lines`` (lines of archived export
files), ``feed_lines`` (lines received from the live feed), ``topic_records`` (messages of
the call topic), ``monitor_settings`` (one row per configured monitor) and ``service_areas``
(one rectangle per dispatch area).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALL_LINES = "call_lines"
FEED_LINES = "feed_lines"
TOPIC_RECORDS = "topic_records"
MONITOR_SETTINGS = "monitor_settings"
SERVICE_AREAS = "service_areas"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MonitorSettings:
    """Settings of one configured monitor."""

    monitor_name: str
    source: str
    header_line: str | None
    batch_interval_ms: int | None
    sort_by_frequency: bool
    fire_only: bool
    host: str | None = None
    port: int | None = None
    topic: str | None = None
    path: str | None = None


class UnknownMonitor(KeyError):
    """No monitor of that name is configured."""


def monitor_settings(spark: SparkSession, table_dir: str, name: str) -> MonitorSettings:
    """The settings row of the named monitor.

    The settings table is configuration with one row per monitor, so reading one row on
    the driver is the intended access; call data never goes this way.
    """
    rows = (
        read_table(spark, table_dir, MONITOR_SETTINGS)
        .where(F.col("monitor_name") == F.lit(name))
        .limit(2)
        .collect()
    )
    if not rows:
        raise UnknownMonitor(name)
    row = rows[0].asDict()
    return MonitorSettings(
        monitor_name=row["monitor_name"],
        source=row["source"],
        header_line=row.get("header_line"),
        batch_interval_ms=row.get("batch_interval_ms"),
        sort_by_frequency=bool(row["sort_by_frequency"]),
        fire_only=bool(row["fire_only"]),
        host=row.get("host"),
        port=row.get("port"),
        topic=row.get("topic"),
        path=row.get("path"),
    )


def monitor_names(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of all configured monitors, sorted."""
    rows = read_table(spark, table_dir, MONITOR_SETTINGS).select("monitor_name").collect()
    return sorted(r["monitor_name"] for r in rows)


def header_of(spark: SparkSession, table_dir: str, monitor: str) -> str | None:
    """Header text the named monitor drops, or None when its source sends none."""
    return monitor_settings(spark, table_dir, monitor).header_line
