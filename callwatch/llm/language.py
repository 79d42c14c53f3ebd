"""Language identification from averaged subword embeddings.

A text becomes the average of the embeddings of its hashed subwords (three and four bytes
of letters, everything else folded to one space); a linear softmax turns the average into
one probability per language. Both layers are trained by stochastic gradient descent in
numpy on a bounded sample of labelled documents. A temperature and a rejection threshold
are then fitted on labelled documents kept out of training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import read_documents

BUCKETS = 4096
SUBWORD_SIZES = (3, 4)
UNKNOWN = "und"
#: Part of the way from chance to certainty below which a score is no evidence.
NEAR_CHANCE = 0.05
SCORE_TYPE = "struct<lang_pred:string, score:double, accepted:boolean>"


def _letter_table() -> np.ndarray:
    """Byte to byte: A-Z lower-cased, a-z and non-ASCII bytes kept, the rest a space."""
    table = np.full(256, 32, dtype=np.uint32)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


LETTERS = _letter_table()


def subword_shares(text: bytes) -> np.ndarray:
    """Share of each hashed subword among all subwords of the whole text."""
    letters = LETTERS[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    repeated_space = np.zeros(len(letters), dtype=bool)
    repeated_space[1:] = (letters[1:] == 32) & (letters[:-1] == 32)
    letters = letters[~repeated_space]
    counts = np.zeros(BUCKETS, dtype=np.float64)
    for size in SUBWORD_SIZES:
        n = len(letters) - size + 1
        if n <= 0:
            continue
        code = np.full(n, size, dtype=np.uint32)
        for k in range(size):
            code *= np.uint32(0x01000193)
            code ^= letters[k:k + n]
        code *= np.uint32(0x9E3779B1)
        counts += np.bincount(code >> np.uint32(20), minlength=BUCKETS)
    return (counts / max(counts.sum(), 1.0)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Trained layers folded into one table of logits per subword bucket."""

    languages: tuple[str, ...]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax((shares @ self.logits + self.bias) / self.temperature)


def train(shares: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], dimensions: int = 16,
          epochs: int = 12, batch: int = 32, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent on the log loss."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    steps, step = epochs * -(-len(labels) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x = shares[rows]
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            now = rate * (1 - step / steps)
            to_embeddings = x.T @ (error @ weights.T)
            weights -= 0.05 * now * hidden.T @ error
            bias -= 0.005 * now * error.sum(axis=0)
            embeddings -= now * to_embeddings
            step += 1
    return LanguageModel(languages, (embeddings @ weights).astype(np.float64), bias.astype(np.float64))


def calibrate(model: LanguageModel, shares: np.ndarray, labels: np.ndarray,
              precision: float = 0.95) -> LanguageModel:
    """Fit the temperature by log loss, then the lowest score that keeps ``precision``.

    A score next to chance is no evidence for any language, as with scripts that no training
    text used, and is always rejected. A single language has no rival, so its score says nothing
    and rejects nothing.
    """
    if not len(labels):
        return model
    rows = np.arange(len(labels))

    def loss(temperature: float) -> float:
        scaled = LanguageModel(model.languages, model.logits, model.bias, temperature)
        return -np.log(scaled.probabilities(shares)[rows, labels] + 1e-12).mean()

    temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    scaled = LanguageModel(model.languages, model.logits, model.bias, temperature)
    found = scaled.probabilities(shares)
    score, right = found.max(axis=1), found.argmax(axis=1) == labels
    order = np.argsort(-score)
    kept_right = np.cumsum(right[order]) / (rows + 1)
    good = np.flatnonzero(kept_right >= precision)
    threshold = score[order[good[-1]]] if len(good) and good[-1] < len(rows) - 1 else 0.0
    chance = 1 / len(model.languages)
    floor = chance + NEAR_CHANCE * (1 - chance) if len(model.languages) > 1 else 0.0
    return LanguageModel(model.languages, model.logits, model.bias, temperature, max(floor, float(threshold)))


def fit_language_model(labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Train on about ``per_language`` documents of each language in ``doc_id, text, lang``.

    The sample is drawn by a hash of the document id, so reruns agree; whole texts are
    turned into subword shares inside Spark and only those reach the driver. Every fifth
    sampled document calibrates. None without labelled text.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)

    @F.arrow_udf("binary")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([subword_shares(t.as_py()).tobytes() for t in texts], pa.binary())

    rows = (labelled.where(draw < share[F.col("lang")])
            .select("doc_id", "lang", shares(F.col("text").cast("binary")).alias("shares"))
            .toPandas().sort_values(["doc_id", "lang"], kind="stable"))
    x = np.stack([np.frombuffer(b, dtype=np.float32) for b in rows["shares"]])
    y = np.array([languages.index(lang) for lang in rows["lang"]])
    held = np.arange(len(y)) % 5 == 4
    return calibrate(train(x[~held], y[~held], languages), x[held], y[held])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """``lang_pred``, ``score`` and ``accepted`` of a text.

    A text that is null or has no letter is ``und`` with score 0 and not accepted, and so is
    every text when there was nothing to learn from.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return nothing

    @F.arrow_udf(SCORE_TYPE)
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.probabilities(subword_shares(t.as_py() or b"")[None, :])[0] for t in texts]
        best = [int(p.argmax()) for p in found]
        score = [float(p[k]) for p, k in zip(found, best, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[k] for k in best], pa.string()), pa.array(score, pa.float64()),
             pa.array([s >= model.threshold for s in score], pa.bool_())],
            names=["lang_pred", "score", "accepted"])

    return F.when(has_letter(text), predict(text.cast("binary"))).otherwise(nothing)


def in_held_out_fold(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify(documents: DataFrame) -> DataFrame:
    """Add ``held_out, lang_pred, score, accepted`` to ``documents``.

    The model learns from the labelled rows outside the held-out fold; text is the only
    input of a prediction. Repeated rows each get their own, equal result.
    """
    held_out = in_held_out_fold(F.col("doc_id"))
    model = fit_language_model(documents.where(~held_out).select("doc_id", "text", "lang"))
    found = documents.select(documents["*"], held_out.alias("_held_out"),
                             predicted_language(F.col("text"), model).alias("_found"))
    kept = [found[c] for c in documents.columns if c not in ("held_out", "lang_pred", "score", "accepted")]
    return found.select(*kept, F.col("_held_out").alias("held_out"), "_found.lang_pred", "_found.score",
                        "_found.accepted")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document with its score."""
    return identify(read_documents(spark, table_dir)).select("doc_id", "held_out", "lang_pred", "score", "accepted")
