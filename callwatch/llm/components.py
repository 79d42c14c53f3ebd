"""Links within groups of any size, for numpy inside Spark tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.operators.components import connected_components

__all__ = ["block_meetings", "connected_components", "join_labels"]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``a`` and ``b`` of one block: each names its group's first position."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def block_meetings(rows: DataFrame, group: str, member: str, block_size: int) -> DataFrame:
    """Deal the rows of each group to tasks so that every two rows meet in exactly one.

    A group is split into blocks of about ``block_size`` rows by a hash of ``member``, and each
    block meets itself and every other. Adds ``block, low, high``: a task takes one ``group,
    low, high`` and compares the rows of block ``low`` with those of block ``high``.
    """
    blocks = rows.groupBy(group).agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
    dealt = rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    return dealt.withColumn("_m", F.explode(others)).select(*rows.columns, "block", "_m.low", "_m.high")
