"""Ingest steps shared by batch and stream jobs: header drop, parse, clean, fire filter.

Every step is a DataFrame-to-DataFrame function built from Spark SQL expressions, so it
works unchanged on a static table or a streaming DataFrame and stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.functions.cleaning import clean_type, is_fire_type
from callwatch.functions.parsing import CALL_FIELDS, field, is_malformed, split_fields
from callwatch.functions.text import decode_utf8

_PARTS = "_fields"


def drop_header(lines: DataFrame, header: str | None, value_col: str = "value") -> DataFrame:
    """Lines whose text is not exactly the header, wherever the header stands.

    Equality is exact, so a header with a byte-order mark or an extra comma is kept as a
    call line. A null header drops nothing; null lines are kept.
    """
    if header is None:
        return lines
    return lines.where(~F.col(value_col).eqNullSafe(F.lit(header)))


def parse_calls(lines: DataFrame, keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """Split each line into the seven call fields and flag malformed lines.

    Output: the ``keep`` columns, the seven fields, ``raw_line`` and ``is_malformed``.
    A malformed line (null, or more than seven fields) has all seven fields null; any
    other line has all seven fields non-null, short lines padded with empty strings.
    """
    value = F.col(value_col)
    with_parts = lines.select(*keep, value.alias("raw_line"), split_fields(value).alias(_PARTS))
    bad = is_malformed(F.col("raw_line"), F.col(_PARTS))
    return with_parts.select(
        *keep,
        *[F.when(~bad, field(F.col(_PARTS), i)).alias(name) for i, name in enumerate(CALL_FIELDS)],
        F.col("raw_line"),
        bad.alias("is_malformed"),
    )


def valid_calls(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_calls`` that are not malformed, without the parse columns.

    Meant for a parsed table that is stored or cached; on lines, ``parse_valid_calls``
    avoids splitting each line twice.
    """
    return parsed.where(~F.col("is_malformed")).drop("raw_line", "is_malformed")


_CALL_ARRAY = "array<struct<" + ",".join(f"{name}:string" for name in CALL_FIELDS) + ">>"


def parse_valid_calls(lines: DataFrame, keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """The ``keep`` columns and the seven fields of every line that is not malformed.

    Each line is split once: the split array is projected, then a generator emits one
    call record for a valid line and none for a malformed one. Filtering on the split's
    size instead would let Catalyst push the filter below the projection and run the
    regular expression twice per line.
    """
    value = F.col(value_col)
    with_parts = lines.select(*keep, value.alias("raw_line"), split_fields(value).alias(_PARTS))
    bad = is_malformed(F.col("raw_line"), F.col(_PARTS))
    record = F.struct(*[field(F.col(_PARTS), i).alias(name) for i, name in enumerate(CALL_FIELDS)])
    calls = F.when(bad, F.array().cast(_CALL_ARRAY)).otherwise(F.array(record))
    return with_parts.select(*keep, F.inline(calls))


def rejected_lines(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The malformed rows: where they came from and the unchanged line."""
    return parsed.where(F.col("is_malformed")).select(*keep, "raw_line")


def parse_rejected_lines(lines: DataFrame, keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """The ``keep`` columns and ``raw_line`` of every malformed line, each line split once."""
    value = F.col(value_col)
    with_parts = lines.select(*keep, value.alias("raw_line"), split_fields(value).alias(_PARTS))
    bad = is_malformed(F.col("raw_line"), F.col(_PARTS))
    rows = F.when(bad, F.array(F.struct(F.col("raw_line").alias("raw_line")))).otherwise(
        F.array().cast("array<struct<raw_line:string>>"))
    return with_parts.select(*keep, F.inline(rows))


def clean_call_types(calls: DataFrame) -> DataFrame:
    """Calls with ``call_type`` cleaned; every other column unchanged."""
    return calls.withColumn("call_type", clean_type(F.col("call_type")))


def filter_fire_calls(cleaned: DataFrame) -> DataFrame:
    """Calls whose cleaned type holds the whole word fire."""
    return cleaned.where(is_fire_type(F.col("call_type")))


def prepare_calls(lines: DataFrame, header: str | None, fire_only: bool,
                  keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """Lines to cleaned valid calls: header drop, parse, set malformed aside, clean, and the
    fire filter when asked (omitted from the plan otherwise)."""
    calls = clean_call_types(parse_valid_calls(drop_header(lines, header, value_col), keep, value_col))
    return filter_fire_calls(calls) if fire_only else calls


def message_values(messages: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Each message's value as text, key dropped; one message is always one line."""
    return messages.select(*keep, decode_utf8(F.col("value")).alias("value_text"))


def topic_lines(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded message values as call lines in a ``value`` column."""
    return message_values(messages, keep=keep).withColumnRenamed("value_text", "value")
