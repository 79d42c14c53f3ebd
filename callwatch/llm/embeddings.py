"""Near duplicates among embeddings: spherical k-means cells and blocked cosine products.

Directions of a bounded sample give the cell centres. Each vector lives in its nearest cell
and visits every other that can hold a partner: bounds on angles leave out only cells that
cannot, so no close pair is lost, however the vectors are spread. Residents of a cell are
multiplied with each other and with its visitors, block by block; only counts and a spanning
set of links leave a product, never all pairs. One vector of each linked group is kept.
"""

from __future__ import annotations

import math
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import stored_table
from callwatch.llm.components import connected_components, join_labels

BLOCK = 4096
#: Where the bounds leave out no cell, smaller cells would only copy vectors more often.
VECTORS_PER_CELL = 4096
#: Room for rounding in the bounds.
SLACK = 1e-7
SAMPLE_PER_CELL = 40
MAX_SAMPLE = 200_000


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spherical_centres(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Unit centres that maximise the cosine of each sampled vector with its own centre."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = np.concatenate([(sample[k:k + 4096] @ centres.T).argmax(axis=1) for k in range(0, len(sample), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1)
        centres = np.where(length[:, None] > 1e-12, sums / np.maximum(length, 1e-12)[:, None], centres)
    return centres


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` of the vectors that have a direction."""
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    v = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists(v, lambda x: x != 0)
    return vectors.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & finite & nonzero)


def similar_links(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between vectors with cosine at or above ``threshold``.

    Returns ``vec_id, partner, n_links``: per product of two blocks, how many partners a
    vector has there and the first vector of its linked group in that product.
    Vectors of another length than the most frequent one link among themselves.
    """
    rows = usable(vectors).withColumn("d", F.size("v"))
    sizes = [(r["d"], r["n"]) for r in rows.groupBy("d").agg(F.count("*").alias("n")).collect()]
    found = [_links_of_length(rows.where(F.col("d") == d).select("vec_id", "v"), d, n, threshold) for d, n in sizes if d]
    if not found:
        return vectors.sparkSession.createDataFrame([], "vec_id long, partner long, n_links long")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _meetings(placed: DataFrame) -> DataFrame:
    """Deal ``cell, visitor, vec_id, v`` to tasks so that residents meet all, and visitors no visitor.

    Adds ``block, low, high``: a task takes one ``cell, low, high`` and compares its two blocks.
    Blocks of residents come first.
    """
    blocks = placed.groupBy("cell").agg(*[F.ceil(F.count_if(who) / BLOCK).cast("int").alias(name) for name, who in (
        ("own", ~F.col("visitor")), ("guests", F.col("visitor")))])
    draw = F.xxhash64("vec_id")
    block = F.when(F.col("visitor"), F.col("own") + F.pmod(draw, F.greatest("guests", F.lit(1)))).otherwise(
        F.pmod(draw, F.col("own"))).cast("int")
    last = F.when(F.col("visitor"), F.col("own")).otherwise(F.col("own") + F.col("guests")) - 1
    others = F.transform(F.sequence(F.lit(0), last), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    return (placed.join(F.broadcast(blocks), "cell").withColumn("block", block).withColumn("_m", F.explode(others))
            .select("cell", "vec_id", "v", "block", "_m.low", "_m.high"))


def _links_of_length(rows: DataFrame, dimensions: int, n: int, threshold: float) -> DataFrame:
    cells = max(1, round(min(math.sqrt(n), n / VECTORS_PER_CELL)))
    wanted = min(MAX_SAMPLE, SAMPLE_PER_CELL * cells)
    draw = F.pmod(F.xxhash64(F.lit("cells"), "vec_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = rows.where(draw <= wanted / n).orderBy("vec_id").limit(2 * wanted).toPandas()
    centres = spherical_centres(unit_vectors(np.stack(sample["v"])), cells) if len(sample) else np.eye(1, dimensions)

    def settle(frames):
        for frame in frames:
            if len(frame):
                near = unit_vectors(np.stack(frame["v"])) @ centres.T
                yield frame.assign(home=near.argmax(axis=1), near=near.max(axis=1))

    v_type = dict(rows.dtypes)["v"]
    settled = rows.mapInPandas(settle, f"vec_id long, v {v_type}, home int, near double").checkpoint()
    # Angle from each centre to its farthest resident; nobody visits an empty cell.
    radius = np.full(len(centres), -np.inf)
    for cell in settled.groupBy("home").agg(F.min("near").alias("near")).collect():
        radius[cell["home"]] = math.acos(min(1.0, max(-1.0, cell["near"])))
    # Partners are at most this angle apart. One of them can be on the other side of the border
    # between two cells only if the border, a plane through the origin, is within that angle.
    widest = math.acos(min(1.0, max(-1.0, threshold)))
    margin = math.sin(min(widest, math.pi / 2))

    def visit(frames):
        for frame in frames:
            if not len(frame):
                continue
            home = frame["home"].to_numpy()
            near = unit_vectors(np.stack(frame["v"])) @ centres.T
            gap = near[np.arange(len(near)), home][:, None] - near
            apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
            possible = gap <= margin * apart + SLACK
            possible &= np.arccos(np.clip(near, -1, 1)) <= radius + widest + SLACK
            # Visiting only cells of a lower number finds each pair in one cell, not two.
            possible &= np.arange(len(centres))[None, :] < home[:, None]
            yield frame[["vec_id", "v", "home"]].assign(visits=[np.flatnonzero(p).astype(np.int32) for p in possible])

    found = settled.mapInPandas(visit, f"vec_id long, v {v_type}, home int, visits array<int>").checkpoint()
    placed = found.select(F.col("home").alias("cell"), F.lit(False).alias("visitor"), "vec_id", "v").unionByName(
        found.select(F.explode("visits").alias("cell"), F.lit(True).alias("visitor"), "vec_id", "v"))

    def products(key: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        ids, block = frame["vec_id"].to_numpy(), frame["block"].to_numpy()
        v = unit_vectors(np.stack(frame["v"]))
        counts, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        rows_of = np.flatnonzero(block == low)
        others = np.flatnonzero(block == high)
        for start in range(0, len(rows_of), 512):
            part = rows_of[start:start + 512]
            linked = v[part] @ v[others].T >= threshold
            linked &= part[:, None] != others[None, :]
            a, b = np.nonzero(linked)
            counts[part] += linked.sum(axis=1)
            if low != high:
                counts[others] += linked.sum(axis=0)
            labels = join_labels(labels, part[a], others[b])
        kept = counts > 0
        return pd.DataFrame({"vec_id": ids[kept], "partner": ids[labels[kept]], "n_links": counts[kept]})

    return _meetings(placed).groupBy("cell", "low", "high").applyInPandas(
        products, "vec_id long, partner long, n_links long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    Null, zero and non-finite vectors link with nothing and stay. Rows that repeat an id are
    linked like any others and share its result; a null id links with nothing.
    """
    links = similar_links(vectors, threshold).checkpoint()
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("partner").alias("b")))
    counts = links.groupBy(F.col("vec_id").alias("_id")).agg(F.sum("n_links").alias("n_links"))
    groups = groups.withColumnRenamed("node", "_id")
    found = counts.join(groups, "_id", "left")
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(found, F.col("vec_id") == F.col("_id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(stored_table(spark, table_dir, "embeddings"))
