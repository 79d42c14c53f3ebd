"""Jobs over an archive folder of gzip CSV export files.

Each job takes the files as one file, a folder or a glob (``paths``), and ``base_dir``,
the folder that file names are reported relative to.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callwatch.operators import aggregates, ingest, reports
from callwatch.plans.archive import CALL_VIEW, register_call_view
from callwatch.sources.archive import archive_stream, read_archive_lines
from callwatch.streaming.jobs import CallIngest, run_to_end

LOG = logging.getLogger(__name__)

RAW_TITLE = "DataFrame: uncleansed count: "
CLEAN_TITLE = "cleansed count: "


def scan_lines(spark: SparkSession, paths: str | Iterable[str], base_dir: str) -> DataFrame:
    """``file_name, value``: every line of every file, header lines included."""
    return read_archive_lines(spark, paths, base_dir).select("file_name", "value")


@dataclass
class TypeReport:
    """The batch report: line count, columns and the raw and cleaned type frequencies.

    ``raw`` (one row per raw type) is cached so that the count and the lines come from
    one scan; ``release`` frees it once the lines are written.
    """

    n_lines: int
    columns: list[str]
    lines: DataFrame
    raw: DataFrame

    def release(self) -> None:
        self.raw.unpersist()


def type_report(spark: SparkSession, paths: str | Iterable[str], base_dir: str,
                header: str | None) -> TypeReport:
    """Read the archive, drop headers, count lines, parse, and report type frequencies.

    One aggregation by raw type over the parsed lines serves everything: the raw
    frequency (malformed lines as the null group), the line count (its sum) and the
    cleaned frequency (cleaning the few raw types and adding up).
    Report lines: ``section`` raw or cleaned, ``position`` from 1, ``line``.
    """
    kept = ingest.drop_header(scan_lines(spark, paths, base_dir), header)
    parsed = ingest.parse_calls(kept)
    columns = register_call_view(parsed)
    raw = spark.sql(f"SELECT call_type, count(*) AS n_calls FROM {CALL_VIEW} GROUP BY call_type").persist()
    n_lines = int(raw.agg(F.sum("n_calls")).collect()[0][0] or 0)
    LOG.info("non-header lines: %d; call table columns: %s", n_lines, ", ".join(columns))
    clean = aggregates.clean_frequency_from_raw(raw)
    lines = reports.frequency_report([("raw", RAW_TITLE, raw), ("cleaned", CLEAN_TITLE, clean)])
    return TypeReport(n_lines=n_lines, columns=columns, lines=lines, raw=raw)


@dataclass
class IngestResult:
    calls: DataFrame
    quarantine: DataFrame
    n_calls: int
    n_rejected: int


def ingest_archive(spark: SparkSession, paths: str | Iterable[str], base_dir: str,
                   header: str | None, output_dir: str) -> IngestResult:
    """Write the call table and the quarantine of malformed lines under ``output_dir``.

    One pass writes both as the two partitions of ``<output_dir>/lines``. They are replaced on
    every run, so running again on the same folder gives the same tables. Fields are kept raw
    (types not cleaned).
    """
    parsed = ingest.parse_calls(ingest.drop_header(scan_lines(spark, paths, base_dir), header), keep=("file_name",))
    # A valid call is stored as its fields, a malformed line as its text.
    rows = parsed.withColumn("raw_line", F.when(F.col("is_malformed"), F.col("raw_line")))
    rows.write.mode("overwrite").partitionBy("is_malformed").parquet(f"{output_dir}/lines")
    stored = spark.read.schema(rows.schema).parquet(f"{output_dir}/lines")
    calls, quarantine = ingest.valid_calls(stored), ingest.rejected_lines(stored, keep=("file_name",))
    n_calls, n_rejected = calls.count(), quarantine.count()
    LOG.info("ingested %d calls, quarantined %d malformed lines", n_calls, n_rejected)
    return IngestResult(calls, quarantine, n_calls, n_rejected)


def start_incremental_ingest(spark: SparkSession, folder: str, base_dir: str, header: str | None,
                             output_dir: str, checkpoint_dir: str, files_per_batch: int = 100) -> StreamingQuery:
    """Ingest files that arrived since the last run, then stop.

    The file stream's checkpoint records every file already taken, so each file is
    ingested exactly once across runs and restarts; each micro-batch is written under its
    batch id with overwrite, so a retried batch replaces rather than duplicates.
    """
    stream = archive_stream(spark, folder, base_dir, files_per_batch=files_per_batch)
    job = CallIngest(output_dir, keep=("file_name",), header=header)
    return job.start(stream, checkpoint_dir)


def incremental_ingest(spark: SparkSession, folder: str, base_dir: str, header: str | None,
                       output_dir: str, checkpoint_dir: str, files_per_batch: int = 100) -> CallIngest:
    """Run one incremental ingest to the end and return the job (to read its tables)."""
    run_to_end(start_incremental_ingest(spark, folder, base_dir, header, output_dir, checkpoint_dir, files_per_batch))
    return CallIngest(output_dir, keep=("file_name",), header=header)
