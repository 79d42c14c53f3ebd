"""Similarity join of texts: near duplicates by the Jaccard similarity of word shingles.

A text is the set of its hashed word shingles, of four words by default. Under a random global order of all
shingles, two similar sets begin with the same one with a probability that is their
similarity; under another order they do so again. The join groups texts whose leading
shingles agree under five orders at once, so that five prefix filters are intersected before
any pair is formed, and it repeats this with independent sets of orders: as many as let a pair
at the threshold pass one of them with all but 1e-7, 28 for a threshold of 0.85. Equal sets
pass all, and texts that only share a passage pass hardly any. Candidates are then compared
exactly.

Texts with equal sets are joined before that. In a large group every text is first compared
with the smallest id only; groups that this leaves in several components are then compared
in full, block by block, and return only the links that join their texts.
"""

from __future__ import annotations

import math
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import read_documents
from callwatch.llm.components import block_meetings, connected_components, join_labels
from callwatch.llm.hashing import BASE, BYTE_CODES, mixed, odd_numbers, running_sums, span_hashes

SHINGLE_WORDS = 4
PERCENT = 85
ORDERS_PER_FILTER = 5
#: Probability that a pair at the threshold passes no filter.
MISSED = 1e-7
#: Groups up to this size compare all their pairs at once.
SMALL_GROUP = 6
#: Texts on either side of one blocked comparison.
FAMILY_BLOCK = 512

WORD_FACTORS = odd_numbers(16)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a whole text, A-Z lower-cased."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = np.concatenate([[True], IS_SPACE[data], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    word = span_hashes(running_sums(data, FOLDED_CODES), starts, ends)
    n = min(words, len(word))
    last = len(word) - n + 1
    code = np.full(last, n, dtype=np.uint64)
    for k in range(n):
        code += word[k:k + last] * WORD_FACTORS[k]
    return np.unique(mixed(code))


def filter_orders(percent: int = PERCENT) -> np.ndarray:
    """Factors that order all shingles at random, ``ORDERS_PER_FILTER`` for each filter."""
    passes = min((percent / 100) ** ORDERS_PER_FILTER, 1 - MISSED)
    filters = math.ceil(math.log(MISSED) / math.log1p(-passes))
    draw = np.random.default_rng(20240301).integers(0, 1 << 63, (filters * ORDERS_PER_FILTER, 1), dtype=np.uint64)
    return draw * np.uint64(2) + np.uint64(1)


def filter_keys(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """One key per filter, from the leading shingle under each of its orders."""
    leading = np.full(len(orders), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 8192):
        np.minimum(leading, (shingles[start:start + 8192] * orders).min(axis=1), out=leading)
    per_filter = leading.reshape(-1, ORDERS_PER_FILTER) * WORD_FACTORS[8:8 + ORDERS_PER_FILTER]
    return mixed(per_filter.sum(axis=1) + np.arange(len(per_filter), dtype=np.uint64))


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared)


def _summaries(documents: DataFrame, percent: int, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys`` per row; ``set_id`` is equal for equal sets."""
    orders = filter_orders(percent)

    @F.arrow_udf("struct<n:long, set_id:binary, keys:array<long>>")
    def summary(texts: pa.Array) -> pa.Array:
        rows = []
        with np.errstate(over="ignore"):
            for text in texts:
                found = shingle_set(text.as_py() or b"", words)
                if not len(found):
                    rows.append((0, None, None))
                    continue
                both = np.array([found.sum(), mixed(found ^ np.uint64(BASE)).sum(), len(found)], dtype=np.uint64)
                rows.append((len(found), both.tobytes(), filter_keys(found, orders).view(np.int64)))
        n, set_id, keys = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(set_id, pa.binary()),
                                           pa.array(keys, pa.list_(pa.int64()))], names=["n", "set_id", "keys"])

    return documents.select("doc_id", summary(F.col("text").cast("binary")).alias("s")).select(
        "doc_id", F.col("s.n").alias("n_shingles"), "s.set_id", "s.keys")


def _verified(pairs: DataFrame, documents: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar."""
    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found, last, last_set = [], None, None
        with np.errstate(over="ignore"):
            for a, b in zip(left, right, strict=True):
                if a.as_py() != last:
                    last = a.as_py()
                    last_set = shingle_set(last, words)
                found.append(similar(last_set, shingle_set(b.as_py(), words), percent))
        return pa.array(found, pa.bool_())

    texts = documents.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("text"))
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").where(alike("text_a", "text_b")).select("a", "b").distinct()


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``rep, family``: texts that meet, over large groups, texts of another component.

    A family holds all texts that such groups connect, so that each pair is compared once.
    """
    placed = (members.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
              .select("key", "rep", "first", F.coalesce("component", "rep").alias("component")))
    split = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    edges = placed.join(split, "key").select(F.col("rep").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).select(F.col("node").alias("rep"), F.col("component").alias("family"))


def _family_links(families: DataFrame, documents: DataFrame, percent: int, words: int) -> DataFrame:
    """``a, b``: links that join all similar texts of each family, from blocked comparisons."""
    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            return pa.array([shingle_set(t.as_py(), words).tobytes() for t in texts], pa.binary())

    texts = documents.where(F.col("text").isNotNull()).select(F.col("doc_id").alias("rep"), "text")
    rows = families.join(texts, "rep").select("rep", "family", hashed(F.col("text").cast("binary")).alias("shingles"))

    def compare(key: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        ids, block = frame["rep"].to_numpy(), frame["block"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in frame["shingles"]]
        size = np.array([len(s) for s in sets])
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), size), uses[column] > 1
        row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        mine, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
        common = np.zeros((len(mine), len(others)), dtype=np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [start, start + 4096]))
            holds = np.zeros((len(sets), 4096), dtype=np.float32)
            holds[row[part], column[part] - start] = 1
            common += holds[mine] @ holds[others].T
        union = size[mine][:, None] + size[others][None, :] - common
        a, b = np.nonzero((common > 0) & (100 * common >= percent * union))
        labels = join_labels(np.arange(len(ids)), mine[a], others[b])
        return pd.DataFrame({"a": ids, "b": ids[labels]})[ids != ids[labels]]

    return block_meetings(rows, "family", "rep", FAMILY_BLOCK).groupBy("family", "low", "high").applyInPandas(
        compare, "a long, b long")


def near_duplicate_texts(documents: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``doc_id, text``.

    ``component_id`` is the smallest id reachable over pairs whose sets of shingles of ``words``
    words have a Jaccard similarity of at least ``percent`` / 100. Null texts and texts without words have no
    shingles and are alone; a null id has no component. Rows that repeat an id share its group.
    """
    found = _summaries(documents, percent, words).checkpoint()
    sets = found.where("set_id is not null and doc_id is not null")
    owners = sets.groupBy("set_id").agg(F.min("doc_id").alias("rep"))
    reps = sets.join(owners, "set_id").where(F.col("doc_id") == F.col("rep"))
    keyed = reps.select("rep", F.explode("keys").alias("key")).distinct()
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("rep").alias("first")).where("n > 1").checkpoint()
    members = keyed.join(sizes, "key").checkpoint()

    stars = members.where("rep <> first").select(F.col("first").alias("a"), F.col("rep").alias("b"))
    small = members.where(F.col("n").between(3, SMALL_GROUP)).groupBy("key").agg(F.array_sort(F.collect_set("rep")).alias("reps"))
    within = (small.select("reps", F.explode("reps").alias("a"))
              .select("a", F.explode(F.filter("reps", lambda r: r > F.col("a"))).alias("b")))
    links = _verified(stars.unionByName(within).distinct(), documents, percent, words).checkpoint()
    groups = connected_components(links)
    families = _unsettled(members.where(F.col("n") > SMALL_GROUP), groups)
    more = _family_links(families, documents, percent, words)
    found_so_far = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(found_so_far.unionByName(more))

    classes = owners.join(groups, owners["rep"] == groups["node"], "left").select(
        F.col("set_id").alias("_set"), F.coalesce("component", "rep").alias("component"))
    return found.join(classes, F.col("set_id") == F.col("_set"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def text_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_texts(read_documents(spark, table_dir))
