"""Call types that look like misspellings of a far more frequent type.

Two forms are compared only if they may be two edits apart: of three pieces of a form, two edits
leave one unchanged and shift it by two characters at most. So each form looks up its own
pieces under the lengths that the other may have, and types that differ in their digits, such as
numbered units, never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwatch.functions.text import fold_type

MAX_EDITS = 2
PIECES = MAX_EDITS + 1
TIMES_MORE = 10


def _piece(form: Column, length: Column, k: int, shift: int = 0) -> Column:
    """Where piece ``k`` of a form of ``length`` characters would be found in ``form``."""
    start = F.floor(length * k / PIECES).cast("int")
    size = F.floor(length * (k + 1) / PIECES).cast("int") - start
    at = start + shift
    return F.when((at >= 0) & (at + size <= F.char_length(form)), F.struct(
        length.alias("length"), F.lit(k).alias("k"), F.substring(form, at + 1, size).alias("piece")))


def misspelled_types(frequency: DataFrame) -> DataFrame:
    """``folded_type, n_calls, likely_type, likely_calls, n_edits`` from ``call_type, n_calls``.

    The likely type is one or two edits away, has at least ten times the calls and the same
    digits in the same order; of several the one with the fewest edits, then the most calls, then the
    first in order. Empty forms count for nothing.
    """
    forms = frequency.groupBy(fold_type(F.col("call_type")).alias("form")).agg(F.sum("n_calls").cast("long").alias("n_calls")).where("form <> ''")
    forms = forms.withColumn("digits", F.regexp_replace("form", "[^0-9]", ""))
    length = F.char_length("form")
    own = F.array(*[_piece(F.col("form"), length, k) for k in range(PIECES)])
    likely = forms.select(F.col("form").alias("likely_type"), F.col("n_calls").alias("likely_calls"), "digits", F.explode(own).alias("key"))
    reach = range(-MAX_EDITS, MAX_EDITS + 1)
    looked_up = F.array(*[_piece(F.col("form"), length + more, k, shift) for more in reach for k in range(PIECES) for shift in reach])
    rare = forms.select("form", "n_calls", "digits", F.explode(F.array_distinct(F.array_compact(looked_up))).alias("key"))
    pairs = (rare.join(likely, ["digits", "key"]).where(F.col("likely_calls") >= F.col("n_calls") * TIMES_MORE)
             .withColumn("n_edits", F.levenshtein("form", "likely_type", MAX_EDITS)).where(F.col("n_edits") > 0))
    best = F.min(F.struct("n_edits", (-F.col("likely_calls")).alias("fewer"), "likely_type")).alias("best")
    return pairs.groupBy("form", "n_calls").agg(best).select(
        F.col("form").alias("folded_type"), "n_calls", "best.likely_type", (-F.col("best.fewer")).alias("likely_calls"), "best.n_edits")
