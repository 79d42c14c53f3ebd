"""Readers for stored tables, archive folders, the text feed and the call topic."""

from callwatch.sources.archive import archive_stream, read_archive_lines
from callwatch.sources.tables import (
    MonitorSettings,
    UnknownMonitor,
    header_of,
    monitor_names,
    monitor_settings,
    read_table,
)
from callwatch.sources.topic import MESSAGE_SCHEMA, kafka_options, stored_topic_stream, topic_stream

__all__ = [
    "MESSAGE_SCHEMA",
    "MonitorSettings",
    "UnknownMonitor",
    "archive_stream",
    "header_of",
    "kafka_options",
    "monitor_names",
    "monitor_settings",
    "read_archive_lines",
    "read_table",
    "stored_topic_stream",
    "topic_stream",
]
