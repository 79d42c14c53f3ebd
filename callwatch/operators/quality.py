"""Data-quality checks over call lines and calls.

All are grouped counts. Distinct counts run as Spark's two-level aggregation (first by
group and value, then by group), so even a hot group reaches its reducer pre-combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.functions.parsing import CALL_FIELDS
from callwatch.functions.text import fold_type, is_blank


def with_repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs two or more times."""
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(key)
    return rows.join(repeated, key, "left_semi")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """``value, n_copies, n_files`` for every line text that occurs two or more times.

    Lines are counted by hash first, so only texts whose hash repeats are grouped in full.
    """
    hashed = lines.select("value", "file_name", F.xxhash64("value").alias("_hash"))
    return (
        with_repeated(hashed, "_hash").groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("file_name").alias("n_files"))
        .where(F.col("n_copies") >= 2)
    )


def file_line_summary(parsed_all: DataFrame, header: str | None) -> DataFrame:
    """Per file: lines, header lines, valid calls, malformed lines, starts with the header.

    ``parsed_all`` is every line of every file parsed (headers included), with
    ``file_name`` and ``line_no``.
    """
    is_header = F.col("raw_line").eqNullSafe(F.lit(header)) if header is not None else F.lit(False)
    flagged = parsed_all.select("file_name", "line_no", "is_malformed", is_header.alias("_hdr"))
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_hdr")).alias("n_header"),
        F.count_if(~F.col("_hdr") & ~F.col("is_malformed")).alias("n_calls"),
        F.count_if(~F.col("_hdr") & F.col("is_malformed")).alias("n_rejected"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & F.col("_hdr")), F.lit(False)).alias("starts_with_header"),
    )


def header_anomaly_files(lines: DataFrame, header: str | None) -> DataFrame:
    """Files whose first line is not the header, or that repeat it after line 1."""
    is_header = F.col("value").eqNullSafe(F.lit(header)) if header is not None else F.lit(False)
    first = F.col("line_no") == 1
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(first, F.col("value"))).alias("first_line"),
        F.count_if((F.col("line_no") > 1) & is_header).alias("extra_headers"),
        F.coalesce(F.bool_or(first & is_header), F.lit(False)).alias("_starts"),
    )
    return per_file.where(~F.col("_starts") | (F.col("extra_headers") > 0)).drop("_starts")


def repeated_incidents(cleaned: DataFrame) -> DataFrame:
    """Incident numbers on two or more valid calls, with their calls, types and files.

    The two distinct counts copy every row, so they run over repeated incidents only.
    """
    known = cleaned.where(F.col("incident_id") != "").select("incident_id", "call_type", "file_name")
    return (
        with_repeated(known, "incident_id")
        .groupBy("incident_id")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count_distinct("call_type").alias("n_types"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def field_fill_profile(valid: DataFrame) -> DataFrame:
    """Per call field: valid calls, calls where it is empty, calls where it is blank.

    One global aggregation (partial per task, then one tiny merge) and a seven-row unpivot.
    """
    aggs = [F.count(F.lit(1)).alias("n_calls")]
    for name in CALL_FIELDS:
        aggs.append(F.count_if(F.col(name) == "").alias(f"e_{name}"))
        aggs.append(F.count_if(is_blank(F.col(name))).alias(f"b_{name}"))
    totals = valid.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"e_{name}").alias("n_empty"), F.col(f"b_{name}").alias("n_blank"))
        for name in CALL_FIELDS
    ])).alias("s")
    return totals.select("n_calls", stacked).select("s.field", "n_calls", "s.n_empty", "s.n_blank")


def type_spelling_variants(frequency: DataFrame) -> DataFrame:
    """Folded forms shared by two or more distinct cleaned types, with their summed calls."""
    return (
        frequency.groupBy(fold_type(F.col("call_type")).alias("folded_type"))
        .agg(F.count_distinct("call_type").alias("n_variants"), F.sum("n_calls").cast("long").alias("n_calls"))
        .where(F.col("n_variants") >= 2)
    )
