"""Align two tokenizers: which tokens of one end where tokens of the other do, and how often.

Every text is encoded by a byte-level and by a piece vocabulary. Two tokens are linked where
they end at the same byte. How often a pair of ids is linked in the whole corpus is counted
externally: tasks dealt to parts by the piece id write sorted runs of pairs with their documents,
compressed with zstd; a heap merges the runs of a part, piece by piece, so that the
most frequent partner of a piece is known as soon as its last pair has passed. The counts then
go back over the runs and are summed for each document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from callwatch.llm.columns import read_documents
from callwatch.session import work_root

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SEPARATORS = ",|;"
TEXTS_PER_CALL = 64
PARTS = 32
LINKS_PER_RUN = 2_000_000
PAIRS_PER_BLOCK = 1 << 14
PAIRS_PER_MERGE = 1 << 20
RUNS_PER_MERGE = 64
BYTES_PER_TASK = 1 << 26


class Vocabulary(NamedTuple):
    """The bytes of each id, and their number."""

    tokens: list[bytes]
    lengths: np.ndarray

    def spelt(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[k] for k in ids])


def vocabulary(tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(tokens, np.array([len(t) for t in tokens], dtype=np.int64))


class TokenizerPair(NamedTuple):
    """A byte-level tokenizer, a piece tokenizer and the ids of both, printed before each separator."""

    bytewise: Any
    pieces: Any
    a: Vocabulary
    b: Vocabulary
    printed: list[str]


def byte_level_characters() -> dict[str, int]:
    """Byte of each character of a byte-level vocabulary: printable Latin-1 stands for itself,
    the other bytes follow from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_tokenizers(folder: str) -> TokenizerPair:
    """Both tokenizers of ``folder`` with the bytes of their tokens; once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    bytewise = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL_FILE))
    bytewise.encode_special_tokens = True
    byte_of = byte_level_characters()
    entries = [bytewise.id_to_token(k) or "" for k in range(bytewise.get_vocab_size())]
    a = vocabulary([bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in entries])
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    texts = [pieces.id_to_piece(k) for k in range(pieces.vocab_size())]
    b = vocabulary([bytes([int(t[3:5], 16)]) if pieces.is_byte(k) else t.replace("▁", " ").encode()
                    for k, t in enumerate(texts)])
    printed = [f"{k}{s}" for tokens in (a.tokens, b.tokens) for k in range(len(tokens)) for s in SEPARATORS]
    return TokenizerPair(bytewise, pieces, a, b, printed)


class Alignment(NamedTuple):
    n_a: int
    n_b: int
    groups: str
    pairs: np.ndarray


def _written_groups(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, pair: TokenizerPair) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group; ``a_last`` and ``b_last`` end the groups."""
    a_place = np.arange(len(a)) + np.repeat(np.append(0, b_last[:-1] + 1), np.diff(a_last, prepend=-1))
    b_place = np.arange(len(b)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
    codes = np.empty(len(a) + len(b), dtype=np.int64)
    codes[a_place], codes[b_place] = a * len(SEPARATORS), (b + len(pair.a.tokens)) * len(SEPARATORS)
    codes[a_place[a_last]] += 1
    codes[b_place[b_last]] += 2
    return "".join([pair.printed[c] for c in codes.tolist()])[:-1]


def align(text: bytes, a_ids: list[int], b_ids: list[int], pair: TokenizerPair) -> Alignment | None:
    """Groups and links of one text, or None when its tokens don't spell it.

    ``pairs`` holds the piece id of each link in the upper 32 bits and the other id in the lower.
    No token is empty, so every group ends with exactly one link.
    """
    if pair.a.spelt(a_ids) != text or pair.b.spelt(b_ids) != text:
        return None
    a, b = np.array(a_ids, dtype=np.int64), np.array(b_ids, dtype=np.int64)
    _, a_last, b_last = np.intersect1d(np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b]),
                                       assume_unique=True, return_indices=True)
    return Alignment(len(a), len(b), _written_groups(a, b, a_last, b_last, pair), b[b_last] << 32 | a[a_last])


def pack(**columns: np.ndarray) -> bytes:
    """Columns as a zstd-compressed Arrow stream of short blocks."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table, max_chunksize=PAIRS_PER_BLOCK)
    return sink.getvalue().to_pybytes()


def blocks(packed: bytes) -> Iterator[list[np.ndarray]]:
    for batch in pa.ipc.open_stream(packed):
        yield [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def unpack(packed: bytes) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.ipc.open_stream(packed).read_all().columns]


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, dtype=np.int64)
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def merge_runs(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs of sorted runs in order, with summed counts.

    The heap holds the next block of each run by its first pair. Pairs before the first
    pair of every block still to come are complete and leave at once.
    """
    heap: list[tuple[int, int, list[np.ndarray], Iterator[list[np.ndarray]]]] = []

    def open_next(k: int, rest: Iterator[list[np.ndarray]]) -> None:
        block = next(rest, None)
        if block:
            heapq.heappush(heap, (int(block[0][0]), k, block, rest))

    for k, run in enumerate(runs):
        open_next(k, blocks(run))
    held: list[list[np.ndarray]] = []
    while heap:
        _, k, block, rest = heapq.heappop(heap)
        held.append(block)
        open_next(k, rest)
        if heap and sum(len(pairs) for pairs, _ in held) < PAIRS_PER_MERGE:
            continue
        pairs, counts = summed(*[np.concatenate(column) for column in zip(*held, strict=True)])
        done = np.searchsorted(pairs, heap[0][0]) if heap else len(pairs)
        yield pairs[:done], counts[:done]
        held = [[pairs[done:], counts[done:]]]


def with_best(merged: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Mark the pairs whose count is the highest of their piece; a piece waits for its last pair."""
    pairs = counts = np.empty(0, dtype=np.int64)

    def marked(end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, first, member = np.unique(pairs[:end] >> 32, return_index=True, return_inverse=True)
        return pairs[:end], counts[:end], counts[:end] == np.maximum.reduceat(counts[:end], first)[member]

    for more in merged:
        pairs, counts = np.append(pairs, more[0]), np.append(counts, more[1])
        open_piece = np.searchsorted(pairs, pairs[-1] >> 32 << 32) if len(pairs) else 0
        if open_piece:
            yield marked(open_piece)
            pairs, counts = pairs[open_piece:], counts[open_piece:]
    if len(pairs):
        yield marked(len(pairs))


def _runs(found: list[tuple[int, np.ndarray]]) -> pa.Table:
    """Runs of ``(row, pairs)`` of some documents, one for each part: counts, and pairs by document."""
    rows = np.repeat([row for row, _ in found], [len(pairs) for _, pairs in found])
    pairs = np.concatenate([pairs for _, pairs in found])
    order = np.lexsort((rows, pairs))
    rows, pairs = rows[order], pairs[order]
    first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (rows[1:] != rows[:-1])))
    links = np.diff(np.append(first, len(pairs)))
    rows, pairs = rows[first], pairs[first]
    run, part = found[0][0], (pairs >> 32) % PARTS
    packed = []
    for k in np.unique(part):
        own = part == k
        distinct, counts = summed(pairs[own], links[own])
        packed.append({"run": run, "part": int(k), "counts": pack(pair=distinct, n=counts),
                       "records": pack(pair=pairs[own], row=rows[own] - run, n=links[own])})
    return pa.Table.from_pylist(packed, RUN_SCHEMA)


RUN_SCHEMA = pa.schema({"run": pa.int64(), "part": pa.int32(), "counts": pa.binary(), "records": pa.binary()})
COUNTS = ("n_a", "n_b", "n_links")


def _encoder(folder: str, id_type: pa.DataType):
    """Turn ``row, doc_id, text`` into one row per text, and the runs of their pairs in between."""
    texts_schema = pa.schema({"row": pa.int64(), "doc_id": id_type, **dict.fromkeys(COUNTS, pa.int64()),
                              "groups_sha256": pa.string()})
    schema = pa.unify_schemas([texts_schema, RUN_SCHEMA])

    def whole(table: pa.Table) -> list[pa.RecordBatch]:
        filled = [table[f.name] if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema]
        return pa.table(filled, schema=schema).to_batches()

    def readable(text: bytes | None) -> str:
        try:
            return (text or b"").decode()
        except UnicodeDecodeError:
            return ""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_tokenizers(folder)
        found, links = [], 0
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_CALL):
                rows, ids, texts = [c.to_pylist() for c in batch.slice(start, TEXTS_PER_CALL).columns]
                texts = [readable(t) for t in texts]
                encoded = pair.bytewise.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
                out = []
                for row, doc_id, text, a in zip(rows, ids, texts, encoded, strict=True):
                    one = align(b" " + text.encode(), a.ids, pair.pieces.encode(text), pair) if text else None
                    if one is None:
                        out.append((row, doc_id, 0, 0, 0, ""))
                        continue
                    out.append((row, doc_id, one.n_a, one.n_b, len(one.pairs), hashlib.sha256(one.groups.encode()).hexdigest()))
                    found.append((row, one.pairs))
                    links += len(one.pairs)
                yield from whole(pa.table([list(c) for c in zip(*out, strict=True)], schema=texts_schema))
                if links >= LINKS_PER_RUN:
                    yield from whole(_runs(found))
                    found, links = [], 0
        if found:
            yield from whole(_runs(found))

    return encode


def _merged_runs(table: pa.Table) -> pa.Table:
    """One run of all runs of a group."""
    pairs, counts = [np.concatenate(c) for c in zip(*merge_runs(table["counts"].to_pylist()), strict=True)]
    return pa.table({"run": table["run"][:1], "part": table["part"][:1], "counts": [pack(pair=pairs, n=counts)]})


def _counted(table: pa.Table) -> pa.Table:
    """All pairs of a part with their counts, in blocks."""
    found = [pack(pair=p, n=n, best=b) for p, n, b in with_best(merge_runs(table["counts"].to_pylist()))]
    return pa.table({"part": pa.array([table["part"][0].as_py()] * len(found), pa.int32()),
                     "pairs": pa.array(found, pa.binary())})


def pair_counts(runs: DataFrame) -> DataFrame:
    """``part, pairs``: the count of every pair over all ``run, part, counts``.

    At most some 64 runs are merged at once; more take several passes, as in any external sort.
    """
    while True:
        most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        groups = -(-most // RUNS_PER_MERGE)
        if groups <= 1:
            return runs.groupBy("part").applyInArrow(_counted, "part int, pairs binary").checkpoint()
        dealt = runs.withColumn("dealt", F.pmod(F.xxhash64("run"), F.lit(groups)))
        runs = dealt.groupBy("part", "dealt").applyInArrow(_merged_runs, "run long, part int, counts binary").checkpoint()


def _contributions(records: pa.Table, counts: pa.Table) -> pa.Table:
    """``row, n_best, count_sum`` of the documents in some runs of one part."""
    pairs, totals, best = [np.concatenate(c) for c in zip(*map(unpack, counts["pairs"].to_pylist()), strict=True)]
    order = np.argsort(pairs)
    pairs, totals, best = pairs[order], totals[order], best[order]
    found = []
    for run, packed in zip(records["run"].to_pylist(), records["records"].to_pylist(), strict=True):
        pair, row, links = unpack(packed)
        at = np.searchsorted(pairs, pair)
        rows, n_best = summed(row, links * best[at])
        found.append((rows + run, n_best, summed(row, links * totals[at])[1]))
    return pa.table(dict(zip(("row", "n_best", "count_sum"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def aligned_tokens(documents: DataFrame, work_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of every document of ``doc_id, text``, repeated rows included.

    Gives the numbers of tokens ``n_a, n_b``, of groups and links, and ``groups_sha256``;
    ``n_best``, the links whose pair is the most frequent one of its piece, ties included; and
    ``count_sum``, the summed counts of all linked pairs. Texts that are null, empty, no UTF-8, or
    not spelt by their tokens have zeros and an empty digest. The encoded texts are written to
    ``work_dir``, which must not exist; ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType
    columns = (f"row long, doc_id {id_type.simpleString()}, n_a long, n_b long, n_links long, groups_sha256 string, "
               "run long, part int, counts binary, records binary")
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    numbered.mapInArrow(_encoder(folder, to_arrow_type(id_type)), columns).write.parquet(work_dir)
    encoded = spark.read.parquet(work_dir)
    runs = encoded.where("part is not null")
    counts = pair_counts(runs.select("run", "part", "counts"))

    tasks = F.ceil(F.sum(F.octet_length("records")) / BYTES_PER_TASK).cast("int")
    sizes = F.broadcast(runs.groupBy("part").agg(tasks.alias("tasks")))
    task = F.pmod(F.xxhash64("run"), "tasks").cast("int").alias("task")
    dealt = runs.join(sizes, "part").select("part", task, "run", "records")
    every_task = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")
    shared = counts.join(sizes, "part").select(F.col("part").alias("counted"), every_task, "pairs")
    back = dealt.groupBy("part", "task").cogroup(shared.groupBy("counted", "task")).applyInArrow(
        _contributions, "row long, n_best long, count_sum long")
    sums = back.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = encoded.where("part is null").join(sums, "row", "left")
    back_counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", *back_counts, "groups_sha256")


def token_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alignment of the two tokenizers over all documents."""
    return aligned_tokens(read_documents(spark, table_dir), f"{work_root(spark)}/alignment-{uuid4().hex}")
