"""Column expressions that split a call line into the seven call fields.

A call line holds seven positional fields separated by commas. A comma inside double
quotes does not separate: a comma separates only when an even number of double quotes
follows it up to the end of the line. Trailing commas are removed first, so trailing
empty fields never count. A line with more than seven fields is malformed; a shorter one
is padded with empty fields. Fields keep their text exactly, quotes included, except the
report location, which loses every double quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven call fields, in line order.
CALL_FIELDS = (
    "address",
    "call_type",
    "date_time",
    "latitude",
    "longitude",
    "report_location",
    "incident_id",
)

MAX_FIELDS = len(CALL_FIELDS)

# A separating comma: followed by an even number of double quotes up to the end of the text.
# Possessive quantifiers keep the look-ahead linear per comma; \z is the true end of text.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'


def strip_trailing_commas(line: Column) -> Column:
    """The line without its trailing commas (and so without trailing empty fields)."""
    return F.rtrim(line, F.lit(","))


def split_fields(line: Column) -> Column:
    """Array of the line's fields, with at most MAX_FIELDS + 1 entries.

    The last entry of an array of MAX_FIELDS + 1 holds the rest of the line, which is all
    that is needed to know that the line is malformed.
    """
    return F.split(strip_trailing_commas(line), FIELD_SEPARATOR, MAX_FIELDS + 1)


def is_malformed(line: Column, parts: Column) -> Column:
    """True for a null line or one with more than seven fields."""
    return line.isNull() | F.coalesce(F.size(parts) > MAX_FIELDS, F.lit(True))


def field(parts: Column, position: int) -> Column:
    """Field at 0-based position, padded with the empty string when the line is short."""
    value = F.coalesce(F.get(parts, position), F.lit(""))
    if CALL_FIELDS[position] == "report_location":
        value = F.translate(value, '"', "")
    return value
