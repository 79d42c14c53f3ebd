"""Secret scan: credential patterns and high-entropy strings, in Spark expressions only.

Three patterns find assignments, cloud access keys and long hexadecimal strings. Beyond
them, a window slides over every other long token that mixes letters and digits; symbol
counts are updated as one character enters and one leaves, and a token whose window
reaches the entropy expected of random characters of its class is reported, unless an
allow-list pattern covers it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import read_documents

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Runs of token characters that hold a digit and a letter; tried at the start of a run only.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+")
#: Runs inside a token that use digits and letters of one case only, as base32 and many keys do.
ONE_CASE = (r"(?<![0-9a-z])(?=[a-z]*+[0-9])(?=[0-9]*+[a-z])[0-9a-z]{20,}+"
            r"|(?<![0-9A-Z])(?=[A-Z]*+[0-9])(?=[0-9]*+[A-Z])[0-9A-Z]{20,}+")
#: Bits per character that 99 of 100 random windows of 20 reach: hexadecimal digits, digits and
#: letters of one case (by the 32 symbols of base32), digits and letters of both cases.
HEX_BITS, ONE_CASE_BITS, TOKEN_BITS = 2.9, 3.34, 3.64
#: Random-looking strings that are no secrets: UUIDs, and paths or slugs of short plain words.
#: Repeated groups are possessive, which Java matches without recursion however long the text is.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[/_-]*(?:[A-Za-z]{1,12}|[0-9]{1,4})(?:[/_-]+(?:[A-Za-z]{1,12}|[0-9]{1,4}))++[/_-]*$",
)
SPANS = "array<struct<start:int, end:int, kind:int>>"


def _no_spans() -> Column:
    return F.array().cast(SPANS)


def _matches(text: Column, pattern: str, kind: int, words: Sequence[str] = (), keep=None, group: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points.

    Positions come from the lengths of the matches and of the pieces between them. ``keep``
    tests ``group`` of each match; failing matches are dropped after the search. Texts without
    any of ``words``, in either case, are not searched.
    """
    regex = F.lit(pattern)
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("part"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        good = piece["match"].isNotNull()
        if keep is not None:
            good = good & keep(piece["part"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))
    searched = text.rlike(pattern)
    if words:
        searched = reduce(or_, [F.contains(F.lower(text), F.lit(w)) for w in words]) & searched
    return F.when(searched, F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(_no_spans())


def _x_log_x(x: Column) -> Column:
    return F.when(x > 1, x * F.log2(F.greatest(x, F.lit(1)).cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(token: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters.

    The counts of the 128 ASCII symbols and the sum of ``n log n`` over them change by two
    entries per step, so the work grows with the length of the token only.
    """
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    before = F.concat(F.array_repeat(F.lit(-1), window), codes)
    moves = F.arrays_zip(codes.alias("enters"), F.slice(before, F.lit(1), F.size(codes)).alias("leaves"))

    def step(state: Column, move: Column) -> Column:
        enters, leaves, counts = move["enters"], move["leaves"], state["counts"]
        n_in = F.get(counts, enters)
        n_out = F.coalesce(F.get(counts, leaves), F.lit(0))
        total = state["total"] + F.when(enters == leaves, F.lit(0.0)).otherwise(
            _x_log_x(n_in + 1) - _x_log_x(n_in) + _x_log_x(n_out - 1) - _x_log_x(n_out))
        moved = F.transform(counts, lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
        seen = state["seen"] + 1
        bits = F.when(seen >= window, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(moved.alias("counts"), total.alias("total"), seen.alias("seen"),
                        F.greatest(state["best"], bits).alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("seen"), F.lit(0.0).alias("best"))
    return F.aggregate(moves, start, step, lambda s: s["best"])


def _long_enough(value: Column) -> Column:
    return F.char_length(value) >= MIN_ASSIGNED


def _least_bits(token: Column, bits: float) -> Column:
    return F.when(token.rlike("^[0-9A-Fa-f]+$"), F.lit(HEX_BITS)).otherwise(F.lit(bits))


def _random_looking(allowed: Sequence[str]):
    def keep(token: Column) -> Column:
        good = F.lit(True)
        for pattern in allowed:
            good = good & ~token.rlike(pattern)
        runs = F.regexp_extract_all(token, F.lit(ONE_CASE), F.lit(0))
        random_run = F.exists(runs, lambda run: highest_entropy(run) >= _least_bits(run, ONE_CASE_BITS))
        return good & (random_run | (highest_entropy(token) >= _least_bits(token, TOKEN_BITS)))
    return keep


def add_secret_spans(documents: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``base_spans`` and ``secret_spans``: sorted arrays of ``start, end, kind``.

    ``kind`` indexes ``KINDS``; spans are code points, end exclusive. High-entropy spans that
    touch a pattern's span are left out. A null or empty text has no spans, and repeated
    rows each get their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select(
        documents["*"], _matches(text, ASSIGN, 0, ASSIGN_WORDS, _long_enough, group=2).alias("_assign"),
        _matches(text, ACCESS, 1, ("akia",)).alias("_access"), _matches(text, HEX, 2).alias("_hex"),
        _matches(text, CANDIDATE, 3, (), _random_looking(allowed)).alias("_entropy"))
    base = F.array_sort(F.concat("_assign", "_access", "_hex"), _by_start)
    found = found.withColumn("_base", base)
    added = F.filter("_entropy", lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (found.withColumn("_all", F.array_sort(F.concat("_base", added), _by_start))
            .select(*[documents[c] for c in documents.columns if c not in ("base_spans", "secret_spans")],
                    F.col("_base").alias("base_spans"), F.col("_all").alias("secret_spans")))


def _by_start(a: Column, b: Column) -> Column:
    order = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return order.cast("int")


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, label: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping secrets, replaced by ``label``."""
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], between, F.lit(label))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _count_of(kind: int) -> Column:
    return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, all spans."""
    found = add_secret_spans(read_documents(spark, table_dir).select("doc_id", "text"))
    counts = [_count_of(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts,
                        F.sha2(_joined(F.col("base_spans")), 256).alias("base_sha256"),
                        _joined(F.col("secret_spans")).alias("spans"))
