"""Delay between the live feed and the topic for the same call.

Both streams feed one table of incident numbers in the state store, with the earliest time of
each source. A call may reach its second source at any time, so incidents never expire; every
batch writes the rows it changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callwatch.functions.times import microseconds
from callwatch.operators import ingest
from callwatch.streaming import state
from callwatch.streaming.jobs import AVAILABLE_NOW

TIMES = ("feed_time", "topic_time")


def _deliveries(lines: DataFrame, time: str, to: str) -> DataFrame:
    """``incident_id`` of the valid calls, with the time of delivery in the column ``to``."""
    calls = ingest.parse_valid_calls(lines, keep=(time,)).where(F.col("incident_id") != "")
    return calls.select("incident_id", *[(F.col(time) if c == to else F.lit(None).cast("timestamp_ntz")).alias(c) for c in TIMES])


@dataclass
class DeliveryDelays:
    """Keeps, per incident number, when the feed and the topic first delivered it."""

    output_dir: str

    def start(self, feed: DataFrame, messages: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        both = _deliveries(feed, "recv_time", "feed_time").unionByName(
            _deliveries(ingest.topic_lines(messages, keep=("timestamp",)), "timestamp", "topic_time"))
        first = both.groupBy("incident_id").agg(*[F.min(c).alias(c) for c in TIMES])
        return (first.writeStream.outputMode("update")
                .foreachBatch(lambda changed, batch_id: state.write_version(changed, self.output_dir, batch_id))
                .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start())

    def read(self, spark: SparkSession) -> DataFrame:
        """``incident_id``, both times and ``delay_seconds``; a time is null while its source lacks the call."""
        first = state.read_parts(spark, self.output_dir).groupBy("incident_id").agg(*[F.min(c).alias(c) for c in TIMES])
        delay = (microseconds(F.col("topic_time")) - microseconds(F.col("feed_time"))) / 1e6
        return first.withColumn("delay_seconds", delay)
