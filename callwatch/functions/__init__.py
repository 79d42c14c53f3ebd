"""Column expressions shared by the batch and streaming jobs."""

from callwatch.functions.cleaning import clean_type, is_fire_type
from callwatch.functions.formatting import (
    call_line,
    format_coordinate,
    frequency_line,
    group_heading,
    total_line,
)
from callwatch.functions.parsing import CALL_FIELDS, FIELD_SEPARATOR, split_fields
from callwatch.functions.text import decode_utf8, fold_type, is_blank, is_valid_utf8

__all__ = [
    "CALL_FIELDS",
    "FIELD_SEPARATOR",
    "call_line",
    "clean_type",
    "decode_utf8",
    "fold_type",
    "format_coordinate",
    "frequency_line",
    "group_heading",
    "is_blank",
    "is_fire_type",
    "is_valid_utf8",
    "split_fields",
    "total_line",
]
