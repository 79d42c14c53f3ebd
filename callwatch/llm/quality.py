"""Document quality from a generalised additive model with pairwise interactions.

A text is described by a few shares and means of its characters, words and lines. Each feature
is cut into bins, and its effect is a lookup table with one value per bin. Boosting goes round
the features and adds a shallow tree of one feature at a time to its table; then the pairs of
features that explain most of what is left get tables of their own in the same way. A
score is the sum of looked-up values, so every part of it can be read from a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import read_documents, stored_table

FEATURES = ("log_bytes", "capitals", "digits", "marks", "symbols", "non_ascii", "spaces", "word_length", "short_words",
            "long_words", "marked_words", "distinct_words", "line_length", "repeated_lines", "byte_entropy")
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 200, 60, 8
RATE, SMOOTHING, LEAST_ROWS = 0.1, 1.0, 5
KEEP_FROM = 0.3
#: Labelled documents to learn from, at most about this many.
SAMPLE = 20_000

_BYTE_KINDS = np.full(256, 4)
_BYTE_KINDS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
_BYTE_KINDS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_BYTE_KINDS[[ord(c) for c in "0123456789"]] = 2
_BYTE_KINDS[[ord(c) for c in ".,;:!?'\"-()"]] = 3
_BYTE_KINDS[128:] = 5
_BYTE_KINDS[[9, 10, 11, 12, 13, 32]] = 6


def text_features(text: bytes) -> list[float]:
    """``FEATURES`` of a whole text; shares of an empty text are 0."""
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    n = max(len(data), 1)
    lower, capitals, digits, marks, symbols, other, spaces = np.bincount(_BYTE_KINDS, counts, 7) / n
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _BYTE_KINDS[data] == 6, [True])).astype(np.int8)))
    lengths = edges[1::2] - edges[::2]
    ends_marked = np.isin(_BYTE_KINDS[data[edges[1::2] - 1]], (3, 4)) if len(lengths) else np.zeros(0)
    words, lines = text.split(), text.split(b"\n")
    share = counts[counts > 0] / n
    per_word = max(len(lengths), 1)
    return [np.log1p(len(data)), capitals / max(lower + capitals, 1 / n), digits, marks, symbols, other, spaces,
            lengths.sum() / per_word, (lengths <= 3).sum() / per_word, (lengths > 12).sum() / per_word,
            ends_marked.sum() / per_word, len(set(words)) / max(len(words), 1), len(data) / len(lines),
            1 - len(set(lines)) / len(lines), float(-(share * np.log2(share)).sum())]


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges and a table of values per feature, and tables for some pairs of features."""

    edges: list[np.ndarray]
    tables: np.ndarray
    coarse: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    base: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, features.T, strict=True)], axis=1)

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[self.coarse[i, bins[:, i]], self.coarse[j, bins[:, j]]]
        return total

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``features``."""
        return _probability(self.logits(self.bins(features)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope * slope / (weight + SMOOTHING)


def _best_cut(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sums per bin in the last axis: the best place to cut, and the gain of both sides together."""
    left = [np.cumsum(x, axis=-1)[..., :-1] for x in (slope, weight, rows)]
    right = [x.sum(axis=-1, keepdims=True) - part for x, part in zip((slope, weight, rows), left, strict=True)]
    gain = _gain(left[0], left[1]) + _gain(right[0], right[1])
    gain = np.where((left[2] >= LEAST_ROWS) & (right[2] >= LEAST_ROWS), gain, -1.0)
    cut = gain.argmax(axis=-1)
    return cut + 1, np.take_along_axis(gain, cut[..., None], -1)[..., 0]


def _leaf(slope: np.ndarray, weight: np.ndarray) -> float:
    return RATE * slope.sum() / (weight.sum() + SMOOTHING)


def _tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Values per bin of a tree of depth two over one feature."""
    out = np.zeros(len(slope))

    def grow(start: int, end: int, depth: int) -> None:
        part = slice(start, end)
        if depth and end - start > 1:
            cut, gain = _best_cut(slope[part], weight[part], rows[part])
            if gain > _gain(slope[part].sum(), weight[part].sum()) + 1e-9:
                grow(start, start + int(cut), depth - 1)
                grow(start + int(cut), end, depth - 1)
                return
        out[part] = _leaf(slope[part], weight[part])

    grow(0, len(slope), 2)
    return out


def _pair_tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Values per cell, and gain, of a tree that cuts the first feature and then each side by the second."""
    sums = [np.cumsum(x, axis=0)[:-1] for x in (slope, weight, rows)]
    rest = [x.sum(axis=0) - part for x, part in zip((slope, weight, rows), sums, strict=True)]
    (low_cut, low_gain), (high_cut, high_gain) = _best_cut(*sums), _best_cut(*rest)
    best = int(np.where((low_gain < 0) | (high_gain < 0), -1.0, low_gain + high_gain).argmax())
    gain = low_gain[best] + high_gain[best] if low_gain[best] >= 0 and high_gain[best] >= 0 else 0.0
    out = np.zeros(slope.shape)
    if gain > 0:
        for side, cut in ((slice(None, best + 1), low_cut[best]), (slice(best + 1, None), high_cut[best])):
            for part in ((side, slice(None, cut)), (side, slice(cut, None))):
                out[part] = _leaf(slope[part], weight[part])
    return out, float(gain - _gain(slope.sum(), weight.sum()))


def train(features: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit the tables by cyclic boosting of the log loss; ``good`` holds 0 and 1."""
    n = features.shape[1]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    coarse = np.zeros((n, BINS), dtype=np.int64)
    share = np.clip((good.sum() + 0.5) / (len(good) + 1), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, np.zeros((n, BINS)), coarse, [], np.zeros((0, PAIR_BINS, PAIR_BINS)), float(np.log(share / (1 - share))))
    bins = model.bins(features)
    for k in range(n):
        before = np.searchsorted(np.sort(bins[:, k]), np.arange(BINS), side="left")
        coarse[k] = np.minimum(before * PAIR_BINS // len(good), PAIR_BINS - 1)
    logits = np.full(len(good), model.base)

    def histograms(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = _probability(logits)
        return np.bincount(cell, good - p, cells), np.bincount(cell, p * (1 - p), cells), np.bincount(cell, minlength=cells)

    for _ in range(ROUNDS):
        for k in range(n):
            step = _tree(*histograms(bins[:, k], BINS))
            model.tables[k] += step
            logits += step[bins[:, k]]

    square = (PAIR_BINS, PAIR_BINS)
    cells = {(i, j): coarse[i, bins[:, i]] * PAIR_BINS + coarse[j, bins[:, j]] for i, j in combinations(range(n), 2)}

    def pair_tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        return _pair_tree(*[x.reshape(square) for x in histograms(cells[pair], PAIR_BINS**2)])

    gains = {pair: pair_tree(pair)[1] for pair in cells}
    model.pairs = sorted(gains, key=lambda pair: -gains[pair])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), *square))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            step, _ = pair_tree(pair)
            model.pair_tables[k] += step
            logits += step.ravel()[cells[pair]]
    return model


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel | None:
    """Learn from about ``sample`` rows of ``labels`` (``doc_id, quality``) and their texts.

    Rows are drawn by a hash of the document id, so reruns agree; only their features reach the
    driver. None when no label has a text row.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") > 0).cast("int").alias("good"))
    share = min(1.0, sample / max(known.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit("quality sample"), "doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    rows = (documents.select("doc_id", "text").join(F.broadcast(known.where(draw < share)), "doc_id")
            .select("doc_id", "good", _features(F.col("text")).alias("features")).toPandas())
    if rows.empty:
        return None
    rows = rows.assign(key=rows["features"].map(tuple)).sort_values(["doc_id", "good", "key"], kind="stable")
    return train(np.stack(rows["features"]), rows["good"].to_numpy())


def _features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    return describe(text.cast("binary"))


def quality_score(text: Column, model: AdditiveModel | None) -> Column:
    """Score of a text from 0 to 1; a null text counts as empty, and without a model all score 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.scores(np.array([text_features(t.as_py() or b"") for t in texts])))

    return score(text.cast("binary"))


def in_held_out_fold(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``documents``.

    The model learns from labels outside the held-out fold, and only the text is scored, so
    equal texts have equal scores. ``predicted`` is 1 from a score of 0.3 on: a document is only
    given up when it is clearly poor.
    """
    model = fit_quality_model(documents, labels.where(~in_held_out_fold(F.col("doc_id"))), sample)
    scored = documents.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"),
                              quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels."""
    return score_documents(read_documents(spark, table_dir), stored_table(spark, table_dir, "labels"))
