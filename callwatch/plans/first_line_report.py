"""The type report of an archive whose header text is not known.

Each file's first line is taken as its header, whatever it holds, and every equal line of that
file is dropped with it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.operators import aggregates, ingest, ordering
from callwatch.plans.archive import archive_lines

LOG = logging.getLogger(__name__)


@dataclass
class FirstLineReport:
    """``headers``: ``file_name, header``; ``n_lines``: lines left without them; ``raw`` and
    ``cleaned``: calls per type (malformed lines are the null raw type); ``malformed``: the lines
    set aside."""

    headers: DataFrame
    n_lines: int
    raw: DataFrame
    cleaned: DataFrame
    malformed: DataFrame


def first_lines(lines: DataFrame) -> DataFrame:
    """``file_name, header``: the line of each file with the lowest number."""
    first = F.min(F.struct("line_no", "value"))
    return lines.where(F.col("line_no").isNotNull()).groupBy("file_name").agg(first["value"].alias("header"))


def without_first_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines that differ from the header of their file."""
    named = headers.select(F.col("file_name").alias("header_file"), "header")
    same = F.col("file_name").eqNullSafe(F.col("header_file")) & F.col("value").eqNullSafe(F.col("header"))
    return lines.join(named, same, "left_anti")


def first_line_report(lines: DataFrame) -> FirstLineReport:
    """Report on ``file_name, line_no, value``. The raw frequency is cached: it has one row per
    type and serves the line count and the cleaned frequency."""
    headers = first_lines(lines)
    kept = without_first_lines(lines, headers)
    raw = aggregates.type_frequency(ingest.parse_calls(kept)).persist()
    n_lines = int(raw.agg(F.sum("n_calls")).collect()[0][0] or 0)
    LOG.info("lines after the first lines were dropped: %d", n_lines)
    malformed = ingest.parse_rejected_lines(kept, keep=("file_name", "line_no"))
    return FirstLineReport(headers, n_lines, raw, aggregates.clean_frequency_from_raw(raw), malformed)


def ranked_without_settings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned types by frequency, each file's header taken from its first line."""
    return ordering.order_by_frequency(first_line_report(archive_lines(spark, table_dir)).cleaned)
