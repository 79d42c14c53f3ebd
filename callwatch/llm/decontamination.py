"""Benchmark decontamination: find and remove test passages in training text.

Both sides are cut into windows of 13 normalised words. Four words of each benchmark window
are hashed into a bit table, a set of bounded size which every task receives; it passes
nearly no other window of a document. What it passes is compared word for word with the benchmark by
a join, so the result is exact. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import lower_ascii, read_documents, text_key

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_IN_EITHER_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
BITS_PER_WINDOW = 64
MAX_TABLE_BITS = 1 << 24
#: The windows of a benchmark are sent to every task up to this number, about 100 MB.
MAX_BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``item_id, n, window``: the distinct windows of each item.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(size))
    return (items.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - n + 1)))
            .select("item_id", n.alias("n"), F.array_join(F.slice("words", F.col("at"), n), " ").alias("window"))
            .distinct())


def _window_hash(words: Column, at: Column | int, n: int) -> Column:
    """Hash of four words spread over the window of ``n`` words that starts at index ``at``."""
    return F.xxhash64(*[F.get(words, at + k) for k in sorted({0, n // 3, 2 * n // 3, n - 1})])


def _bit_tables(windows: DataFrame) -> tuple[int, dict[int, list[int]]]:
    """Number of windows and, per window length, the words of its bit table."""
    sizes = {r["n"]: r["k"] for r in windows.groupBy("n").agg(F.count("*").alias("k")).collect()}
    tables = {}
    for n, k in sizes.items():
        bits = min(MAX_TABLE_BITS, 1 << max(10, (k * BITS_PER_WINDOW - 1).bit_length()))
        place = F.pmod(_window_hash(F.split("window", " "), F.lit(0), n), F.lit(bits))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))
        rows = (windows.where(F.col("n") == n)
                .select(F.shiftright(place, 5).cast("int").alias("slot"), bit.alias("bit"))
                .groupBy("slot").agg(F.bit_or("bit").alias("bits")).collect())
        table = [0] * (bits // 32)
        for r in rows:
            table[r["slot"]] = r["bits"]
        tables[n] = table
    return sum(sizes.values()), tables


def _candidates(words: Column, n: int, table: list[int]) -> Column:
    """``at, n, window`` of the windows whose bit is set."""
    bits = F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")
    size = len(table) * 32

    def set_in_table(hashed: Column) -> Column:
        place = F.pmod(hashed, F.lit(size))
        return F.getbit(F.get(bits, F.shiftright(place, 5).cast("int")), F.pmod(place, F.lit(32)).cast("int")) == 1

    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.greatest(F.size(words) - n, F.lit(0))))
    hashes = F.transform(starts, lambda at: _window_hash(words, at, n))
    marked = F.coalesce(F.transform(hashes, lambda h, at: F.when(set_in_table(h), at + 1)),
                        F.array().cast("array<int>"))
    return F.transform(F.array_compact(marked), lambda at: F.struct(
        at.alias("at"), F.lit(n).alias("n"), F.array_join(F.slice(words, at, n), " ").alias("window")))


def _covered(spans: Column) -> Column:
    """Words inside any of the spans ``at, end``."""
    def step(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["at"], state["end"]), F.lit(0))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), (state["n"] + fresh).alias("n"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(spans), start, step, lambda s: s["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Benchmark hits per document: one row for each distinct ``doc_id`` and text.

    Returns ``doc_id, text_key, n_words, hits, item_ids``; ``hits`` are the word spans
    ``at, end`` (from 1, end exclusive) of every window that occurs in the document.
    Null and empty texts have no words; an empty benchmark hits nothing.
    """
    windows = benchmark_windows(benchmark, size).checkpoint()
    n_windows, tables = _bit_tables(windows)
    texts = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    found = [_candidates(F.col("words"), n, table) for n, table in tables.items()]
    none = F.array().cast("array<struct<at:int, n:int, window:string>>")
    marked = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                          F.explode_outer(F.concat(none, *found)).alias("c"))
    marked = marked.select("doc_id", "text_key", "n_words", F.col("c.at").alias("at"),
                           (F.col("c.at") + F.col("c.n")).alias("end"), F.col("c.window").alias("window"))
    known = windows.select("item_id", "window", F.lit(True).alias("known"))
    if n_windows <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)
    span = F.when(F.col("known"), F.struct("at", "end"))
    return (marked.join(known, "window", "left").groupBy("doc_id", "text_key")
            .agg(F.max("n_words").alias("n_words"), F.collect_set(span).alias("hits"),
                 F.collect_set(F.when(F.col("known"), F.col("item_id"))).alias("item_ids")))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when at least a twentieth of its words are hit."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that are contaminated; all other rows stay as they are."""
    found = contamination(documents, benchmark)
    bad = found.where(contaminated(_covered(F.col("hits")), F.col("n_words"))).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (text_key(documents["text"]) == F.col("_key"))
    return documents.join(bad, same, "left_anti")


def without_hit_words(text: Column, hits: Column) -> Column:
    """The text without the words of its hits; what stands between words stays."""
    def kept(piece: Column, at: Column) -> Column:
        hit = F.exists(hits, lambda h: (h["at"] <= at + 1) & (at + 1 < h["end"]))
        return F.concat(piece["gap"], F.when(hit, F.lit("")).otherwise(F.coalesce(piece["word"], F.lit(""))))

    words = F.regexp_extract_all(text, F.lit(WORD_IN_EITHER_CASE), F.lit(0))
    pieces = F.zip_with(F.split(text, WORD_IN_EITHER_CASE, -1), words,
                        lambda gap, word: F.struct(gap.alias("gap"), word.alias("word")))
    return F.when(F.size(hits) > 0, F.array_join(F.transform(pieces, kept), "")).otherwise(text)


def document_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = contamination(read_documents(spark, table_dir), spark.read.parquet(f"{table_dir}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    found = found.withColumn("n_hit", _covered(F.col("hits")).cast("long"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
