"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from callwatch.llm.manifest import verify, write_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest string, at long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    """A row's digest from ``doc_id, source, lang, n_chars, text``."""
    fields = [row[k] for k in (0, 3, 2, 4, 1)]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def grown(nodes):
    """Root of ``nodes`` and each one's siblings: per level those to the left and to the right."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for member in under[k]:
                    paths[member].append(([nodes[i] for i in run if i < k], [nodes[i] for i in run if i > k]))
        under = [[m for k in run for m in under[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def expected(rows, received):
    """Result of ``verify`` in plain Python; ``received`` maps a row to its received copy or None."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    trees = [grown([leaf(r) for r in rows]) for rows in members]
    root, above = grown([subroot for subroot, _ in trees])
    found = []
    for own, (subroot, paths), upper in zip(members, trees, above, strict=True):
        for row, path in zip(own, paths, strict=True):
            copy = received(row)
            node = leaf(copy) if copy else None
            for left, right in path + upper:
                node = digest(*left, node, *right) if node else None
            siblings = digest(*[s for left, right in path + upper for s in left + right])
            found.append((row[0], leaf(row), subroot, root, siblings, node, node == root))
    return sorted(found, key=str)


def documents():
    """Made-up rows: one large source, a null source, single rows, repeated rows, null fields."""
    rows = [(k, f"line {k}\nend", "en", "hot", 10, "x", "y", k) for k in range(260)]
    rows += [(1000 + k, f"ünï {k}", None, f"s{k}", None, None, None, None) for k in range(9)]
    rows += [(2000, None, "en", None, 0, None, None, None), (2001, "", "en", None, 0, None, None, None)]
    return rows + [(3000, "twice", "en", "s1", 5, None, None, None)] * 2 + [(None, "no id", "en", "s1", 5, None, None, None)]


def test_every_proof_leads_to_the_root(spark, scratch):
    rows = documents()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = verify(write_manifest(table, f"{scratch}/manifest"), table)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lambda row: row)
    assert found.where("not verified").isEmpty()


def test_changed_and_lost_documents_are_found(spark, scratch):
    rows = documents()
    table = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") < 100, F.translate("text", "\n", "")).otherwise(F.col("text"))
    received = table.withColumn("text", changed).where("doc_id is null or doc_id <> 200")

    def copy(row):
        if row[0] == 200:
            return None
        return (row[0], row[1].replace("\n", ""), *row[2:]) if row[0] is not None and row[0] < 100 else row

    found = verify(write_manifest(table, f"{scratch}/manifest"), received)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, copy)
    assert {r.doc_id for r in found.where("not verified").collect()} == {*range(100), 200}


@pytest.mark.parametrize("n", [0, 1, 82])
def test_small_tables(spark, scratch, n):
    rows = [(k, "a" * 100_000, "en", "one", 1, None, None, None) for k in range(n)]
    table = spark.createDataFrame(rows, SCHEMA)
    manifest = write_manifest(table, f"{scratch}/manifest")
    assert (manifest.root is None) == (n == 0)
    assert sorted(map(tuple, verify(manifest, table).collect()), key=str) == (expected(rows, lambda row: row) if n else [])
