"""Orderings with explicit positions.

Sorted output is exposed as a ``position`` column, so order survives any sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwatch.session import work_root


def with_position(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                  name: str = "position") -> DataFrame:
    """Add 1-based consecutive positions in the given order, per partition group if any.

    ``order`` must be a total order (ties broken), so positions are deterministic. With
    groups, each group's rows are numbered by one window task. Without groups, rows are
    range-partitioned in order, numbered within their partition, and shifted by the sizes
    of the partitions before them, so no task holds the whole input; only one count per
    partition is broadcast. The range-partitioned rows are checkpointed once (to the
    session's checkpoint folder), because range bounds come from sampling and two
    computations of them could place a row in different partitions.
    """
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(name, F.row_number().over(window).cast("long"))
    spark = df.sparkSession
    work_root(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()).persist()
    # Cached first, so writing the checkpoint does not compute the input a second time.
    tagged = ranged.checkpoint(eager=True)
    ranged.unpersist()
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
        .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def with_position_bounded(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Positions by one window over the whole input, for inputs of a known small bound
    (such as the files of one micro-batch)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def frequency_order(count_col: str = "n_calls", type_col: str = "call_type") -> list[Column]:
    """Descending count, ties by type in code-point order, null type first."""
    return [F.col(count_col).desc(), F.col(type_col).asc_nulls_first()]


def type_order(type_col: str = "call_type") -> list[Column]:
    """Type in ascending code-point order (case-sensitive), null first."""
    return [F.col(type_col).asc_nulls_first()]


def order_by_frequency(frequencies: DataFrame) -> DataFrame:
    """``position, call_type, n_calls``: 1 for the most frequent type."""
    return with_position(frequencies, frequency_order()).select("position", "call_type", "n_calls")


def order_by_call_type(frequencies: DataFrame) -> DataFrame:
    """``position, call_type, n_calls``: types in ascending code-point order."""
    return with_position(frequencies, type_order()).select("position", "call_type", "n_calls")


def with_block_position(df: DataFrame, block: str, order: Sequence[Column], name: str = "position",
                        dealt_by: str | None = None) -> DataFrame:
    """Positions from 1 within each ``block`` value, from one global numbering.

    Rows are numbered once over (block, order); a row's position is its number minus the
    first number of its block. One global pass replaces one ranking per block, so no task
    numbers a whole block. Blocks of a known small bound, such as the types of one batch, are
    numbered by one window task each, which saves the checkpoint of the global pass: ``dealt_by``
    names the column that already brings the rows of a block together, which need not move again.
    """
    if dealt_by is not None:
        return with_position(df, order, partition_by=[dealt_by, block], name=name)
    numbered = with_position(df, [F.col(block).asc_nulls_first(), *order], name="_global")
    firsts = numbered.groupBy(block).agg(F.min("_global").alias("_first"))
    return (
        numbered.join(firsts, block)
        .withColumn(name, (F.col("_global") - F.col("_first") + 1).cast("long"))
        .drop("_global", "_first")
    )
