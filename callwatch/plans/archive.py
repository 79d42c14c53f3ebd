"""Batch jobs over the stored archive lines (``call_lines``).

Each public job takes ``(spark, table_dir)`` and returns a DataFrame; nothing is collected.
The header text is the one configured for the ``archive_batch`` monitor.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.functions.formatting import format_coordinate
from callwatch.operators import aggregates, ingest, ordering, quality, sketches, spelling
from callwatch.sources.tables import CALL_LINES, header_of, read_table

LOG = logging.getLogger(__name__)

ARCHIVE_BATCH = "archive_batch"
LINE_KEYS = ("file_name", "line_no")
CALL_VIEW = "callData"


def archive_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored archive lines: ``file_name, file_time, line_no, value``."""
    return read_table(spark, table_dir, CALL_LINES)


def archive_header(spark: SparkSession, table_dir: str) -> str | None:
    return header_of(spark, table_dir, ARCHIVE_BATCH)


def kept_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive lines without the header lines: ``file_name, line_no, value``."""
    lines = archive_lines(spark, table_dir).select(*LINE_KEYS, "value")
    return ingest.drop_header(lines, archive_header(spark, table_dir))


def parsed_lines(spark: SparkSession, table_dir: str, keep=LINE_KEYS) -> DataFrame:
    """Every kept line parsed into the call fields with its malformed flag."""
    lines = archive_lines(spark, table_dir).select(*keep, "value")
    kept = ingest.drop_header(lines, archive_header(spark, table_dir))
    return ingest.parse_calls(kept, keep=keep)


def valid_lines(spark: SparkSession, table_dir: str, keep=LINE_KEYS) -> DataFrame:
    """The seven raw fields of every kept line that is not malformed."""
    lines = archive_lines(spark, table_dir).select(*keep, "value")
    return ingest.parse_valid_calls(ingest.drop_header(lines, archive_header(spark, table_dir)), keep=keep)


def cleaned_calls(spark: SparkSession, table_dir: str, keep=LINE_KEYS) -> DataFrame:
    """Valid calls with cleaned types."""
    return ingest.clean_call_types(valid_lines(spark, table_dir, keep))


def clean_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """``call_type, n_calls`` per cleaned type."""
    return aggregates.type_frequency(cleaned_calls(spark, table_dir))


# Jobs -------------------------------------------------------------------------------------

def lines_without_header(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every line not exactly equal to the header: ``file_name, line_no, value``."""
    return kept_lines(spark, table_dir)


def line_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """``n_lines``: non-header lines, blank and malformed ones included."""
    return aggregates.count_rows(kept_lines(spark, table_dir))


def call_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every kept line as a call row with ``raw_line`` and ``is_malformed``."""
    return parsed_lines(spark, table_dir)


def bad_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Malformed lines with their file and line number."""
    return ingest.parse_rejected_lines(kept_lines(spark, table_dir), keep=LINE_KEYS)


def calls_with_clean_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid calls with file, line number and the seven fields, the type cleaned."""
    return cleaned_calls(spark, table_dir)


def fire_calls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid calls whose cleaned type holds the whole word fire."""
    return ingest.filter_fire_calls(cleaned_calls(spark, table_dir))


def raw_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls per uncleaned type; malformed lines form one null group."""
    return aggregates.type_frequency(parsed_lines(spark, table_dir))


def cleaned_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls per cleaned type: which call types are most frequent."""
    return clean_frequency(spark, table_dir)


def fire_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fire calls per cleaned type."""
    return aggregates.type_frequency(fire_calls(spark, table_dir))


def cardinality_before_after_cleaning(spark: SparkSession, table_dir: str) -> DataFrame:
    """``n_raw_types`` (null group of malformed lines included) and ``n_clean_types``."""
    return aggregates.type_cardinality(parsed_lines(spark, table_dir))


def ranked_by_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned types with their calls and position, most frequent first, ties by type."""
    return ordering.order_by_frequency(clean_frequency(spark, table_dir))


def ranked_by_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned types with their calls and position, in code-point order of the type."""
    return ordering.order_by_call_type(clean_frequency(spark, table_dir))


def raw_to_clean_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each raw type among valid calls with its cleaned form and its calls."""
    return aggregates.type_variant_map(valid_lines(spark, table_dir))


def spelling_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned types that differ only in case or white space, by folded form."""
    return quality.type_spelling_variants(clean_frequency(spark, table_dir))


def misspelled_call_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Types that look like misspellings of a type with at least ten times the calls."""
    return spelling.misspelled_types(clean_frequency(spark, table_dir))


def monthly_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls per upload month (of the file) and cleaned type."""
    calls = cleaned_calls(spark, table_dir, keep=("file_time",))
    return calls.groupBy(aggregates.month_of(F.col("file_time")).alias("month"), "call_type").agg(
        F.count(F.lit(1)).alias("n_calls")
    )


def fill_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per call field: valid calls, calls where it is empty, calls where it is blank."""
    return quality.field_fill_profile(valid_lines(spark, table_dir))


def printed_coordinates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Longitude and latitude of each valid call as the detail report prints them."""
    valid = valid_lines(spark, table_dir)
    return valid.select(
        *LINE_KEYS,
        format_coordinate(F.col("longitude")).alias("lon_printed"),
        format_coordinate(F.col("latitude")).alias("lat_printed"),
    )


def incidents_on_several_calls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Non-empty incident numbers on two or more valid calls, with calls, types and files."""
    return quality.repeated_incidents(cleaned_calls(spark, table_dir))


def repeated_line_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Line texts that occur more than once, with copies and files."""
    return quality.duplicate_lines(kept_lines(spark, table_dir))


def per_file_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per file: lines, header lines, valid calls, malformed lines, starts with the header."""
    lines = archive_lines(spark, table_dir).select(*LINE_KEYS, "value")
    parsed = ingest.parse_calls(lines, keep=LINE_KEYS)
    return quality.file_line_summary(parsed, archive_header(spark, table_dir))


def header_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files whose first line is not the header or that repeat it later."""
    lines = archive_lines(spark, table_dir).select(*LINE_KEYS, "value")
    return quality.header_anomaly_files(lines, archive_header(spark, table_dir))


def calls_by_file_and_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per file and cleaned type: the number of calls and every call record, sorted."""
    return aggregates.group_calls(cleaned_calls(spark, table_dir), ["file_name"])


def register_call_view(calls: DataFrame, view: str = CALL_VIEW) -> list[str]:
    """Register the call table under ``view`` and return its column names."""
    calls.createOrReplaceTempView(view)
    return list(calls.columns)


def call_types_by_sql(spark: SparkSession, table_dir: str) -> DataFrame:
    """The parsed call table as the SQL view ``callData``; SQL selects every call type."""
    calls = parsed_lines(spark, table_dir, keep=())
    columns = register_call_view(calls)
    LOG.info("view %s columns: %s", CALL_VIEW, ", ".join(columns))
    return spark.sql(f"SELECT call_type FROM {CALL_VIEW}")


def approx_type_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned types, in bounded memory."""
    return cleaned_calls(spark, table_dir).agg(sketches.approx_distinct(F.col("call_type"), 0.01).alias("n_types_est"))


def approx_incidents_by_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct non-empty incident numbers per cleaned type."""
    calls = cleaned_calls(spark, table_dir)
    incident = F.when(F.col("incident_id") != "", F.col("incident_id"))
    return calls.groupBy("call_type").agg(sketches.approx_distinct(incident, 0.01).alias("n_incidents_est"))
