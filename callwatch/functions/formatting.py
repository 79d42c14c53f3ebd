"""Report line formats and coordinate printing.

The reports are DataFrames of sort keys plus a ``line`` column, so formatting runs on the
executors and any sink can take them. ``format_string`` uses Java's formatter, so ``%-Ns``
pads to N characters and never truncates (``rpad`` would truncate).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report formats: frequency pair, group heading, call detail line, running-total line.
FREQUENCY_LINE = "(%s, %d)"
GROUP_HEADING = "%-10s calls: %d"
CALL_LINE = "   %-36s %-24s %-42s (%s, %s)"
TOTAL_LINE = "  %-40s  total received: %d"

# Characters a coordinate is trimmed of: every character up to and including the space.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def trim_edges(text: Column) -> Column:
    """Text without leading and trailing spaces and control characters."""
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def format_coordinate(text: Column) -> Column:
    """A coordinate as the detail report prints it.

    Empty text prints ``0.0000``. Otherwise the trimmed text, when it is a decimal number,
    is read as the nearest 32-bit float and printed with four decimals, halves away from
    zero. Anything else, white space alone included, prints null.
    """
    trimmed = trim_edges(text)
    return (
        F.when(text == "", F.lit("0.0000"))
        .when(trimmed.rlike(DECIMAL_NUMBER), F.format_string("%.4f", trimmed.cast("float")))
        .otherwise(F.lit(None).cast("string"))
    )


def coordinate_number(text: Column) -> Column:
    """A coordinate as a 64-bit number; null when it is empty or not a decimal number."""
    trimmed = trim_edges(text)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


def frequency_line(call_type: Column, n_calls: Column) -> Column:
    """``(TYPE, N)``; a null type prints as null."""
    return F.format_string(FREQUENCY_LINE, call_type, n_calls)


def group_heading(call_type: Column, n_calls: Column) -> Column:
    return F.format_string(GROUP_HEADING, call_type, n_calls)


def call_line(call_type: Column, date_time: Column, address: Column,
              longitude: Column, latitude: Column) -> Column:
    """One detail line: type, time, address and (longitude, latitude)."""
    return F.format_string(
        CALL_LINE, call_type, date_time, address,
        format_coordinate(longitude), format_coordinate(latitude),
    )


def total_line(call_type: Column, n_calls: Column) -> Column:
    return F.format_string(TOTAL_LINE, call_type, n_calls)
