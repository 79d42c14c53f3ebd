"""Merkle manifest of a document table: one root digest, and a proof for every document.

Each document is a leaf. The leaves of a source, in order of their ids, form a tree in which
every three neighbours are hashed to one node; the roots of the sources form one more such
tree, whose root stands for the whole table. Only every fourth level is written. A proof needs
the siblings on all levels, so verification reads the stored nodes below, hashes the levels
between again for one subtree of 81 nodes at a time, takes the siblings and drops the rest.
All subtrees are alike in size, so a source that holds most documents is spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_IN = 3
LEVELS_PER_STORE = 4
SUBTREE = FAN_IN**LEVELS_PER_STORE
PATH = "array<struct<left:string, right:string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each led by its length in bytes; ``-`` stands for a null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def document_leaves(documents: DataFrame) -> DataFrame:
    """``doc_id, copy, tree, leaf``: ``tree`` is the source, ``copy`` numbers rows of one id by their digests."""
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = documents.select("doc_id", tree.alias("tree"), leaf_digest([F.col(f) for f in FIELDS]).alias("leaf"))
    return leaves.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("tree", "leaf")))


def _saved(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Add ``at``, the place of a row in its tree from 0, and ``size``, the rows of the tree.

    Rows are sorted into ranges once and counted within them; a tree that spans many ranges
    is joined range by range, never as a whole.
    """
    ranged = _saved(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), path)
    tree = Window.partitionBy("tree")
    runs = ranged.groupBy("tree", "range").agg(F.count("*").alias("n")).select(
        "tree", "range", (F.sum("n").over(tree.orderBy("range")) - F.col("n")).alias("before"),
        F.sum("n").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranged.withColumn("at", within).join(runs, ["tree", "range"]).select(
        *rows.columns, (F.col("at") + F.col("before")).alias("at"), "size")


def _parents(nodes: Column) -> Column:
    """The level above the digests of one level."""
    groups = F.sequence(F.lit(0), F.ceil(F.size(nodes) / FAN_IN).cast("int") - 1)
    return F.transform(groups, lambda k: F.sha2(F.array_join(F.slice(nodes, k * FAN_IN + 1, FAN_IN), ""), 256))


def _subtree_levels(nodes: Column, size: Column) -> Column:
    """All levels of a subtree, from its stored nodes up to the next stored level or the tree's root."""
    steps = sum(((size > FAN_IN**k).cast("int") for k in range(LEVELS_PER_STORE)), F.lit(0))
    counter = F.slice(F.array(*[F.lit(k) for k in range(LEVELS_PER_STORE)]), F.lit(1), steps)
    return F.aggregate(counter, F.array(nodes), lambda levels, _: F.array_append(levels, _parents(F.element_at(levels, -1))))


def _siblings(levels: Column, at: Column) -> Column:
    """The other members of the runs above node ``at`` of a subtree, level by level."""
    def of_level(nodes: Column, level: Column) -> Column:
        place = F.floor(at / F.pow(F.lit(float(FAN_IN)), level)).cast("int")
        first = place - place % FAN_IN
        return F.struct(F.array_join(F.slice(nodes, first + 1, place - first), "").alias("left"),
                        F.array_join(F.slice(nodes, place + 2, first + FAN_IN - 1 - place), "").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), of_level)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_subtrees(nodes: DataFrame, *columns: str) -> DataFrame:
    """``tree, subtree, size, nodes``: the nodes of one level, at most 81 to a row."""
    return nodes.groupBy("tree", F.floor(F.col("at") / SUBTREE).alias("subtree"), "size").agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", *columns))).alias("nodes"))


def _grow(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Write every fourth level above ``tree, at, size, digest``; return those levels and the roots."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [leaves], leaves
    while largest > 1:
        top = F.element_at(F.element_at(_subtree_levels(F.col("nodes.digest"), F.col("size")), -1), 1)
        above = _in_subtrees(nodes).select("tree", F.col("subtree").alias("at"), F.ceil(F.col("size") / SUBTREE).alias("size"),
                                           top.alias("digest"))
        nodes = _saved(above, f"{folder}/level-{LEVELS_PER_STORE * len(levels)}")
        levels.append(nodes)
        largest = math.ceil(largest / SUBTREE)
    return levels[:-1] or levels, nodes.select("tree", "digest")


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``tree, at, path, ...`` of the nodes of the lowest level, from the paths of the tree roots."""
    carried = [c for c in roots.columns if c not in ("tree", "path")]
    above = roots.withColumn("subtree", F.lit(0).cast("long"))
    for level in reversed(levels):
        inside = _subtree_levels(F.col("nodes.digest"), F.col("size"))
        found = _given(inside, lambda levels: F.transform("nodes", lambda node: F.struct(
            node["at"].alias("subtree"), _siblings(levels, node["at"] % SUBTREE).alias("siblings"))))
        above = (_in_subtrees(level).join(above, ["tree", "subtree"])
                 .select("tree", "path", *carried, F.explode(found).alias("node"))
                 .select("tree", "node.subtree", F.concat("node.siblings", "path").alias("path"), *carried))
    return above.withColumnRenamed("subtree", "at")


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the trees of the sources, and of the tree of their roots."""

    levels: list[DataFrame]
    source_levels: list[DataFrame]
    roots: DataFrame
    root: str | None

    def source_paths(self) -> DataFrame:
        """``tree, subroot, path``: the siblings between each source's root and the root of the table."""
        top = self.source_levels[0].select("tree").distinct().withColumn("path", F.array().cast(PATH))
        paths = _descend(self.source_levels, top).select("at", "path")
        return self.roots.join(paths, "at").select("tree", F.col("digest").alias("subroot"), "path")


def write_manifest(documents: DataFrame, folder: str) -> Manifest:
    """Hash ``documents`` and write the manifest to ``folder``, which must not exist.

    Null and empty fields are told apart. A null source is a source of its own and comes first;
    rows that repeat an id are leaves of their own, in order of their digests. An empty table has
    no root. Columns besides ``doc_id, source, lang, n_chars, text`` don't count.
    """
    leaves = _saved(document_leaves(documents), f"{folder}/leaves")
    numbered = _numbered(leaves, ["doc_id", "copy", "leaf"], f"{folder}/ranges").withColumnRenamed("leaf", "digest")
    levels, subroots = _grow(_saved(numbered, f"{folder}/level-0"), folder)
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    ordered = _saved(_numbered(sources, ["source"], f"{folder}/sources/ranges"), f"{folder}/sources/level-0")
    source_levels, root = _grow(ordered, f"{folder}/sources")
    found = root.first()
    return Manifest(levels, source_levels, ordered.select(F.col("source").alias("tree"), "at", "digest"),
                    found["digest"] if found else None)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def verify(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Check received documents against a manifest, one row per document of the manifest.

    Gives ``doc_id, leaf, subroot, root`` as recorded, ``proof_sha256``, a digest of the
    siblings, and ``folded_root``, the root that the received document leads to; ``verified``
    tells whether it is the recorded one. A document that didn't arrive has no ``folded_root``
    and isn't verified; received documents that the manifest doesn't know give no row.
    """
    spark = received.sparkSession
    claims = document_leaves(received).select(F.col("doc_id").alias("_doc_id"), F.col("copy").alias("_copy"),
                                              F.col("leaf").alias("claimed"))
    leaves = manifest.levels[0]
    same = leaves["doc_id"].eqNullSafe(claims["_doc_id"]) & (leaves["copy"] == claims["_copy"])
    known = leaves.join(claims, same, "left").drop("_doc_id", "_copy")
    above = _descend(manifest.levels[1:], manifest.source_paths()).withColumnRenamed("at", "subtree")
    inside = _subtree_levels(F.col("nodes.digest"), F.col("size"))
    found = _given(inside, lambda levels: F.transform("nodes", lambda node: F.struct(
        node["doc_id"].alias("doc_id"), node["digest"].alias("leaf"), node["claimed"].alias("claimed"),
        _siblings(levels, node["at"] % SUBTREE).alias("siblings"))))
    proofs = (_in_subtrees(known, "doc_id", "claimed").join(above, ["tree", "subtree"])
              .select("subroot", F.col("path").alias("above"), F.explode(found).alias("node"))
              .select("node.*", "subroot", F.concat("node.siblings", "above").alias("path")))
    all_siblings = F.array_join(F.transform("path", lambda run: F.concat(run["left"], run["right"])), "")
    folding = folded(F.col("claimed"), F.col("path"))
    root = F.lit(manifest.root)
    return proofs.select("doc_id", "leaf", "subroot", root.alias("root"), F.sha2(all_siblings, 256).alias("proof_sha256"),
                         folding.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
