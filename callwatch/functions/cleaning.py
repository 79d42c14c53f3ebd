"""Call-type cleaning and the fire-call test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from call types: double quote, hyphen-minus, vertical bar, comma.
DELETED_TYPE_CHARS = '"-|,'

# "fire" in either ASCII case as a whole word; word characters are letters and digits of any
# script and the underscore.
FIRE_WORD = r"(?i)(?<![\p{L}\p{Nd}_])fire(?![\p{L}\p{Nd}_])"

# Line terminators; a type containing one is never a fire call.
LINE_TERMINATORS = r"[\n\r\u0085\u2028\u2029]"


def clean_type(call_type: Column) -> Column:
    """Delete the punctuation that splits one label into variants; nothing else changes.

    Nothing takes a deleted character's place, so ``Rescue - Fire`` becomes
    ``Rescue  Fire``. Cleaning is idempotent.
    """
    return F.translate(call_type, DELETED_TYPE_CHARS, "")


def is_fire_type(cleaned_type: Column) -> Column:
    """True when the cleaned type holds the whole word fire and no line terminator."""
    return cleaned_type.rlike(FIRE_WORD) & ~cleaned_type.rlike(LINE_TERMINATORS)
