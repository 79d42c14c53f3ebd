"""Repeated passages by content-defined chunks.

A gear hash rolls over the last 32 bytes of a text and cuts where its top bits are zero, so
the cuts depend on the text around them and survive insertions before them. Chunks are
deduplicated by digest: the first occurrence stays, by document id and position, and runs
of later ones are removed when they are long enough to be a passage.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import read_documents
from callwatch.llm.spans import cut_documents

GEAR = np.random.default_rng(20230917).integers(0, 1 << 32, 256, dtype=np.uint32)
CUT_BITS = 5
SHORTEST_CHUNK = 16
#: A passage of 50 words is some 290 bytes; its first and last chunk may not repeat.
SHORTEST_RUN = 96


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: every earlier byte's code shifted by its distance."""
    rolled = GEAR[data]
    for distance in (1, 2, 4, 8, 16):
        longer = rolled.copy()
        longer[distance:] += rolled[:-distance] << np.uint32(distance)
        rolled = longer
    return rolled


def chunk_ends(text: bytes) -> list[int]:
    """End of each chunk; the last is the end of the text."""
    data = np.frombuffer(text, dtype=np.uint8)
    ends, last = [], 0
    for cut in (np.flatnonzero(gear_hashes(data) >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist():
        if cut - last >= SHORTEST_CHUNK:
            ends.append(cut)
            last = cut
    if last < len(text):
        ends.append(len(text))
    return ends


def chunks(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end, digest`` of every chunk of every text."""
    @F.arrow_udf("array<struct<start:int, end:int, digest:long>>")
    def split(texts: pa.Array) -> pa.Array:
        offsets, starts, ends, digests = [0], [], [], []
        for one in texts:
            text = one.as_py() or b""
            own = chunk_ends(text)
            own_starts = [0, *own[:-1]] if own else []
            digests += [blake2b(text[a:b], digest_size=8).digest() for a, b in zip(own_starts, own, strict=True)]
            starts += own_starts
            ends += own
            offsets.append(len(ends))
        fields = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                  pa.array(np.frombuffer(b"".join(digests), dtype=np.int64))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(fields, names=["start", "end", "digest"]))

    return documents.where("doc_id is not null").select("doc_id", F.explode(split(F.col("text").cast("binary"))).alias("c")).select(
        "doc_id", "c.*")


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of every chunk that an earlier one equals."""
    found = chunks(documents)
    firsts = (found.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first").checkpoint())
    return found.join(firsts, "digest").where(F.struct("doc_id", "start") != F.col("first")).select("doc_id", "start", "end")


def without_repeated_chunks(documents: DataFrame, shortest_run: int = SHORTEST_RUN) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text`` of every document.

    Runs of repeated chunks of at least ``shortest_run`` bytes are cut. Null texts count as
    empty; a document without an id stays whole and repeats nothing. Rows that repeat an id
    are cut alike.
    """
    return cut_documents(documents, repeated_chunks(documents), shortest_run)


def chunk_deduplicated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or itself, already has."""
    return without_repeated_chunks(read_documents(spark, table_dir))
