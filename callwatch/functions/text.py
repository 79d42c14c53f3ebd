"""Decoding of message bytes and white-space helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for type folding and blank-field checks: space, tab and no-break space.
FOLD_SPACE = "[ \\t\\u00A0]"


def raw_text(value: Column) -> Column:
    """Bytes reinterpreted as a string without any check or replacement."""
    return value.cast("string")


def decode_utf8(value: Column) -> Column:
    """Message bytes as text; each ill-formed byte sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(raw_text(value))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for a null value)."""
    return F.is_valid_utf8(raw_text(value))


def is_blank(text: Column) -> Column:
    """Not empty, and only spaces, tabs and no-break spaces."""
    return text.rlike("\\A" + FOLD_SPACE + "+\\z")


def fold_type(text: Column) -> Column:
    """Type folded for variant detection: edges trimmed, inner runs made one space,
    letters lower-cased."""
    trimmed = F.regexp_replace(text, "\\A" + FOLD_SPACE + "+|" + FOLD_SPACE + "+\\z", "")
    return F.lower(F.regexp_replace(trimmed, FOLD_SPACE + "+", " "))
