"""The call topic on the message bus.

Messages carry ``topic, partition, offset, timestamp, timestamp_type, key, value``, the
schema of Spark's Kafka source. Every stream job takes a DataFrame of that shape, so the
live topic and a stored copy of it (``topic_records``) run through the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value")

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options for the topic: every partition, from the latest offsets when the
    checkpoint stores no position (a stored position always wins)."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return options


def topic_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of the topic as a stream, with bytes unchanged.

    Needs the Kafka connector on the classpath.
    """
    messages = (
        spark.readStream.format("kafka")
        .options(**kafka_options(servers, topic, starting_offsets, max_offsets_per_trigger))
        .load()
    )
    return messages.select(
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("timestampType").alias("timestamp_type"),
        "key", "value",
    )


def stored_topic_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Messages stored as Parquet files (a topic archive), replayed as a stream.

    Files are taken in modification-time order, ``files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )
