"""Checks over topic messages: partition summary, producer retries, undecodable values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.functions.text import is_valid_utf8
from callwatch.operators.ingest import message_values, parse_calls
from callwatch.operators.quality import with_repeated


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per partition: messages, null values, valid and malformed calls, offsets, latest time."""
    parsed = parse_calls(
        message_values(messages, keep=("partition", "offset", "timestamp")),
        keep=("partition", "offset", "timestamp"),
        value_col="value_text",
    )
    return parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("raw_line").isNull()).alias("n_null_values"),
        F.count_if(~F.col("is_malformed")).alias("n_calls"),
        F.count_if(F.col("is_malformed")).alias("n_malformed"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("max_timestamp"),
    )


def retry_duplicates(messages: DataFrame) -> DataFrame:
    """Messages repeating an earlier message of their partition (same key and value bytes).

    Messages are counted by hash first, so only repeated ones are compared in full. The first
    offset of each set is found by aggregation, which combines map-side, and
    only sets with two or more messages are joined back; AQE splits a hot set's join
    partition, so a message repeated a million times is not one task's work.
    """
    hashed = messages.select("partition", "offset", "key", "value",
                             F.xxhash64("partition", "key", "value").alias("_hash"))
    keyed = with_repeated(hashed, "_hash").drop("_hash")
    firsts = (
        keyed.groupBy("partition", "key", "value")
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .drop("_n")
        .withColumnRenamed("partition", "_p").withColumnRenamed("key", "_k").withColumnRenamed("value", "_v")
    )
    cond = (
        (keyed["partition"] == firsts["_p"])
        & keyed["key"].eqNullSafe(firsts["_k"])
        & keyed["value"].eqNullSafe(firsts["_v"])
    )
    return (
        keyed.join(firsts, cond, "inner")
        .where(F.col("offset") > F.col("first_offset"))
        .select("partition", "offset", "first_offset")
    )


def undecodable_values(messages: DataFrame) -> DataFrame:
    """Messages whose value is present but not well-formed UTF-8, with its size in bytes."""
    return (
        messages.where(F.col("value").isNotNull() & ~is_valid_utf8(F.col("value")))
        .select("partition", "offset", F.octet_length("value").cast("int").alias("n_bytes"))
    )
