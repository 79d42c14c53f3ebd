"""Long repeated strings, found by a hash index of sampled suffixes.

Only suffixes at anchors are indexed: in every window of the wanted length, the 200-byte
string with the smallest hash is an anchor, so equal windows have the same anchor at the same
place. No suffix array is built: a batch of documents becomes one level of the index, an
unordered table of the hashes of its anchors' strings with the number of occurrences. New batches are matched against the levels there
are, and levels of about equal size merge, so that n batches leave about log n levels.

Anchors that occur again are then compared with the bytes around them, which gives the exact
ends of each match, and matches never reach across documents.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import read_documents
from callwatch.llm.components import block_meetings
from callwatch.llm.hashing import BYTE_CODES, mixed, powers, running_sums, span_hashes
from callwatch.llm.spans import cut_documents

LENGTH = 400
ANCHOR = LENGTH // 2
ROWS_PER_TASK = 20_000


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = best(values[:-step], values[step:])
        step *= 2
    return best(values[:len(values) - (width - step)], values[width - step:])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, hashes of their strings and of all bytes around them."""
    n, reach = len(text), LENGTH - ANCHOR
    if n < LENGTH:
        return (np.empty(0, dtype=np.int64),) * 3
    sums = running_sums(np.frombuffer(text, dtype=np.uint8))
    at = np.arange(n - ANCHOR + 1)
    hashes = span_hashes(sums, at, at + ANCHOR)
    least = _sliding(np.minimum, hashes, reach + 1)
    padded = np.zeros(len(least) + 2 * reach, dtype=np.uint64)
    padded[reach:reach + len(least)] = least
    chosen = np.flatnonzero(_sliding(np.maximum, padded, reach + 1) == hashes)
    left, right = np.maximum(chosen - reach, 0), np.minimum(chosen + LENGTH, n)
    around = span_hashes(sums, left, right) + (chosen - left).astype(np.uint64)
    return chosen, hashes[chosen].view(np.int64), mixed(around).view(np.int64)


def document_anchors(documents: DataFrame) -> DataFrame:
    """``doc_id, at, key, around`` of every anchor."""
    @F.arrow_udf("array<struct<at:int, key:long, around:long>>")
    def find(texts: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            found = [anchors(t.as_py() or b"") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])])
        fields = [pa.array(np.concatenate([f[k] for f in found]) if found else [], kind)
                  for k, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(fields, names=["at", "key", "around"]))

    return documents.where("doc_id is not null").select(
        "doc_id", F.explode(find(F.col("text").cast("binary"))).alias("a")).select("doc_id", "a.*")


class SuffixIndexFamily:
    """Levels of anchors, each ``key, n, low, high``: occurrences, and two of their surroundings.

    ``low`` and ``high`` are the extreme hashes of the bytes around an anchor: if they are equal,
    all its occurrences have the same surroundings.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    @staticmethod
    def _merged(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts).groupBy("key").agg(
            F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))

    def add(self, found: DataFrame) -> None:
        """Index a batch of ``document_anchors``; levels within a factor of two merge."""
        level = found.groupBy("key").agg(F.count("*").alias("n"), F.min("around").alias("low"),
                                         F.max("around").alias("high"))
        if not self.levels:
            self.levels = [(-1, level)]
            return
        if self.levels[0][0] < 0:
            first = self.levels[0][1].checkpoint()
            self.levels = [(first.count(), first)]
        level = level.checkpoint()
        size = level.count()
        while self.levels and self.levels[-1][0] <= 2 * size:
            level = self._merged([self.levels.pop()[1], level]).checkpoint()
            size = level.count()
        self.levels.append((size, level))

    def repeated(self) -> DataFrame:
        """Anchors that occur more than once over all levels."""
        parts = [level for _, level in self.levels]
        return (parts[0] if len(parts) == 1 else self._merged(parts)).where("n > 1")


def _exact_spans(contexts: DataFrame) -> DataFrame:
    """``key, around, first, last``: part of each context covered by windows that others share.

    ``contexts`` holds the bytes around anchors, dealt to tasks by ``task, low, high``.
    """
    reach = LENGTH - ANCHOR

    def compare(key: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
        n, width = len(frame), LENGTH + reach
        left, size = frame["left"].to_numpy(), frame["bytes"].str.len().to_numpy()
        data = np.zeros((n, width), dtype=np.uint8)
        for k, (text, start) in enumerate(zip(frame["bytes"], reach - left, strict=True)):
            data[k, start:start + len(text)] = np.frombuffer(text, dtype=np.uint8)
        keys = frame["key"].to_numpy().view(np.uint64)
        first, last = np.full(n, width), np.full(n, -1)
        with np.errstate(over="ignore"):
            up, down = powers(width + 1)
            sums = np.zeros((n, width + 1), dtype=np.uint64)
            np.cumsum(BYTE_CODES[data] * up[:width], axis=1, out=sums[:, 1:])
            for start in range(reach + 1):
                valid = np.flatnonzero((start >= reach - left) & (start + LENGTH <= reach - left + size))
                window = mixed((sums[valid, start + LENGTH] - sums[valid, start]) * down[start] + keys[valid])
                order = np.argsort(window)
                same = window[order][1:] == window[order][:-1]
                shared = np.zeros(len(valid), dtype=bool)
                shared[order[1:][same]] = shared[order[:-1][same]] = True
                hit = valid[shared]
                first[hit] = np.minimum(first[hit], start)
                last[hit] = start + LENGTH
        out = pd.DataFrame({"key": frame["key"], "around": frame["around"], "first": first - reach, "last": last - reach})
        return out[last > 0]

    return contexts.groupBy("task", "low", "high").applyInPandas(compare, "key long, around long, first int, last int")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of bytes in strings of 400 bytes that start elsewhere too."""
    reach = LENGTH - ANCHOR
    family = SuffixIndexFamily()
    family.add(document_anchors(documents))
    known = family.repeated().select("key", (F.col("low") != F.col("high")).alias("mixed")).checkpoint()
    shared = document_anchors(documents).join(known, "key").checkpoint()

    groups = shared.groupBy("key", "around", "mixed").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))
    groups = groups.checkpoint()
    wanted = groups.where("mixed").select("key", "around", "first.doc_id", "first.at")
    tasks = max(1, -(-wanted.count() // ROWS_PER_TASK))
    wanted = block_meetings(wanted.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)).cast("int")),
                            "task", "around", 2 * ROWS_PER_TASK)
    per_document = wanted.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "around", "at", "task", "low", "high")).alias("wanted"))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    left = F.least(F.col("w.at"), F.lit(reach))
    contexts = texts.join(per_document, "doc_id").select("text", F.explode("wanted").alias("w")).select(
        "w.key", "w.around", "w.task", "w.low", "w.high", left.alias("left"),
        F.substring("text", F.col("w.at") - left + 1, left + LENGTH).alias("bytes"))
    again = groups.where("n > 1").select("key", "around", F.lit(-reach).alias("first"), F.lit(LENGTH).alias("last"))
    covered = again.unionByName(_exact_spans(contexts)).groupBy("key", "around").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return shared.join(covered.checkpoint(), ["key", "around"]).select(
        "doc_id", F.greatest(F.col("at") + F.col("first"), F.lit(0)).alias("start"), (F.col("at") + F.col("last")).alias("end"))


def without_repeated_strings(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text`` of every document.

    Every byte covered by a 400-byte string that also starts elsewhere, in another document or
    the same one, is removed, the first occurrence included. Null texts count as empty; a
    document without an id stays whole. Rows that repeat an id repeat each other's text.
    """
    return cut_documents(documents, repeated_spans(documents))


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of each document without its long repeated strings."""
    return without_repeated_strings(read_documents(spark, table_dir))
