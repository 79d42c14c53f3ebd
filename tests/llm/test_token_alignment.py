"""Token alignment against plain Python, and merged counts against a counter.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from callwatch.llm import token_alignment
from callwatch.llm.token_alignment import aligned_tokens, load_tokenizers, merge_runs, pack, unpack, with_best

SCHEMA = "doc_id long, text string, row long, part int"
TEXTS = [None, "", " ", "a", "The quick brown fox, the lazy dog.", "The quick brown fox, the lazy dog.", "<|endoftext|> <s>",
         "Grüße aus Köln — 你好 🙂\n\n\tна здоровье", "  two  spaces ", "<0x41> ▁under", "x" * 30_000, "word " * 20_000]


@pytest.fixture(scope="module")
def pair():
    return load_tokenizers(os.environ["TOKENIZER_DIR"])


def ends(ids, vocabulary):
    found, at = {}, 0
    for place, k in enumerate(ids):
        at += len(vocabulary.tokens[k])
        found[at] = place + 1
    return found


def expected(texts, pair):
    rows, links = [], []
    for text in texts:
        a = pair.bytewise.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pair.pieces.encode(text or "")
        full = (" " + (text or "")).encode()
        groups, own, last = [], [], (0, 0)
        if text and pair.a.spelt(a) == full == pair.b.spelt(b):
            a_ends, b_ends = ends(a, pair.a), ends(b, pair.b)
            for cut in sorted(a_ends.keys() & b_ends.keys()):
                now = a_ends[cut], b_ends[cut]
                groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), last, now, strict=True)))
                own.append((a[now[0] - 1], b[now[1] - 1]))
                last = now
        links.append(own)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((*((len(a), len(b)) if groups else (0, 0)), len(groups), len(own), digest))
    counts = Counter(p for own in links for p in own)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(*r[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), r[4])
            for r, own in zip(rows, links, strict=True)]


def test_alignment_equals_plain_python(spark, scratch, pair, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUNS_PER_MERGE", 2)
    documents = spark.createDataFrame([(k, t, 7, 7) for k, t in enumerate(TEXTS)] + [(None, "a", 7, 7)], SCHEMA).repartition(4)
    found = aligned_tokens(documents, f"{scratch}/alignment").collect()
    wanted = expected([*TEXTS, "a"], pair)
    assert sorted((tuple(r) for r in found), key=str) == sorted(((k, *w) for k, w in zip([*range(len(TEXTS)), None], wanted, strict=True)), key=str)


def test_empty_table(spark, scratch):
    assert aligned_tokens(spark.createDataFrame([], SCHEMA), f"{scratch}/alignment").collect() == []


def test_runs_merge_to_exact_counts(monkeypatch):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_BLOCK", 7)
    monkeypatch.setattr(token_alignment, "PAIRS_PER_MERGE", 20)
    rng = random.Random(5)
    runs = [Counter((rng.randrange(9) << 32) | rng.randrange(12) for _ in range(rng.randrange(1, 300))) for _ in range(11)]
    packed = [pack(pair=np.array(sorted(r)), n=np.array([r[p] for p in sorted(r)])) for r in runs]
    total = sum(runs, Counter())
    merged = [np.concatenate(c).tolist() for c in zip(*with_best(merge_runs(packed)), strict=True)]
    best = {p >> 32: max(n for q, n in total.items() if q >> 32 == p >> 32) for p in total}
    assert merged == [sorted(total), [total[p] for p in sorted(total)], [total[p] == best[p >> 32] for p in sorted(total)]]
    assert [c.tolist() for c in unpack(packed[0])][0] == sorted(runs[0])
