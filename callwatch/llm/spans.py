"""Cut byte spans out of texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUT_TYPE = "struct<n_bytes:long, n_removed:long, n_spans:long, kept_sha256:string, text:string>"


def joined_spans(starts: np.ndarray, ends: np.ndarray, shortest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Touching and overlapping spans as one; those shorter than ``shortest`` are left out."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.ones(len(starts), dtype=bool)
    first[1:] = starts[1:] > reach[:-1]
    last = np.roll(first, -1)
    starts, ends = starts[first], reach[last] if len(reach) else reach
    long_enough = ends - starts >= shortest
    return starts[long_enough], ends[long_enough]


def cut_result(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Values of ``CUT_TYPE`` for one text and its joined spans."""
    data = np.frombuffer(text, dtype=np.uint8)
    ends = np.minimum(ends, len(data))
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    kept = data[np.cumsum(edges[:-1]) == 0].tobytes()
    return (len(text), len(text) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(),
            kept.decode("utf-8", errors="ignore"))


def cut(text: Column, spans: Column, shortest: int = 1) -> Column:
    """``CUT_TYPE`` of a text without the bytes of ``spans``, an array of ``start, end``.

    Spans that touch are one; those shorter than ``shortest`` bytes stay in the text, and so
    does everything when ``spans`` is null. A character cut apart is dropped from ``text``.
    """
    @F.arrow_udf(CUT_TYPE)
    def run(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for one, a, b in zip(texts, starts, ends, strict=True):
            a = np.asarray(a.as_py() or [], dtype=np.int64)
            b = np.asarray(b.as_py() or [], dtype=np.int64)
            rows.append(cut_result(one.as_py() or b"", *joined_spans(a, b, shortest)))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return run(text.cast("binary"), F.transform(spans, lambda s: s["start"]), F.transform(spans, lambda s: s["end"]))


def cut_documents(documents: DataFrame, spans: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_id`` and the cut of every document; ``spans`` holds ``doc_id, start, end``."""
    per_document = spans.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    joined = documents.select("doc_id", "text").join(per_document, F.col("doc_id") == F.col("_id"), "left")
    return joined.select("doc_id", cut(F.col("text"), F.col("_spans"), shortest).alias("c")).select("doc_id", "c.*")
