"""Topic calls without producer retries.

A producer that gets no answer sends its message again. The copy has the same bytes, a later
offset and a timestamp within a day of the first. Messages are recognised by a digest, and per
digest and day only the earliest and latest timestamp are remembered, so a message that is
repeated endlessly takes no more room than one that came twice. Days that no retry can reach any
more are not read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callwatch.functions.times import microseconds
from callwatch.operators import ingest
from callwatch.streaming import state
from callwatch.streaming.jobs import AVAILABLE_NOW

#: In microseconds: how far a retry's timestamp may be from the first, and how late it may come.
DAY = 86_400_000_000
LATEST_RETRY = 7 * DAY
LATEST_SCHEMA = "partition int, latest long"
SEEN_SCHEMA = "partition int, digest string, low long, high long, day long, batch_id long"


def message_digest(key: Column, value: Column) -> Column:
    """Digest of a message's bytes that tells null from empty."""
    size = F.coalesce(F.octet_length(key).cast("string"), F.lit("-"))
    kind = F.when(value.isNull(), F.lit("-")).otherwise(F.lit("+"))
    return F.md5(F.concat(F.concat(size, kind).cast("binary"), F.coalesce(key, F.lit(b"")), F.coalesce(value, F.lit(b""))))


def find_retries(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """``partition, offset`` of the messages that repeat an earlier one.

    ``messages`` holds ``partition, offset, digest, t``; ``seen`` the earliest and latest time per
    ``partition, digest, day`` of all messages before. A message looks into its own day, where any
    earlier copy is near enough, and into the days next to it, where the nearest one decides.
    """
    looks = messages.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("side")).select(
        "partition", "digest", "offset", "t", "side", (F.floor(F.col("t") / DAY) + F.col("side")).alias("day"),
        *[F.when(F.col("side") == 0, F.col("t")).alias(end) for end in ("low", "high")])
    known = seen.select("partition", "digest", F.lit(-1).cast("long").alias("offset"), F.lit(None).cast("long").alias("t"),
                        F.lit(None).cast("int").alias("side"), "day", "low", "high")
    before = Window.partitionBy("partition", "digest", "day").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    near = (F.when(F.col("side") == 0, F.col("first").isNotNull())
            .when(F.col("side") < 0, F.col("last") >= F.col("t") - DAY)
            .otherwise(F.col("first") <= F.col("t") + DAY))
    found = looks.unionByName(known).select("*", F.min("low").over(before).alias("first"), F.max("high").over(before).alias("last"))
    return found.where(F.col("side").isNotNull() & near).select("partition", "offset").distinct()


@dataclass
class CallsWithoutRetries:
    """Appends the calls of a topic to a table, each once however often its producer sent it.

    Messages of a partition must arrive in the order of their offsets, as the bus delivers
    them. No message is dropped for being late: one that is more than 7 days behind its partition
    always counts as new. Malformed messages go to a quarantine.
    """

    output_dir: str

    def _dir(self, name: str) -> str:
        return f"{self.output_dir.rstrip('/')}/{name}"

    def _seen(self, spark: SparkSession, first_day: int, last_day: int, batch_id: int) -> DataFrame:
        """What earlier batches left for the given days."""
        base = self._dir("seen")
        days = [f"{base}/day={day}" for day in range(first_day, last_day + 1)]
        there = [path for path in days if state.path_exists(spark, path)]
        if not there:
            return spark.createDataFrame([], SEEN_SCHEMA)
        return spark.read.schema(SEEN_SCHEMA).option("basePath", base).parquet(*there).where(F.col("batch_id") < batch_id)

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        latest = state.read_version(spark, self._dir("latest"), batch_id - 1, spark.createDataFrame([], LATEST_SCHEMA).schema)
        own = messages.select("partition", "offset", "value", message_digest(F.col("key"), F.col("value")).alias("digest"),
                              microseconds(F.col("timestamp")).alias("t")).persist()
        try:
            first, last = own.agg(F.min("t"), F.max("t")).first()
            if first is not None:
                self._append(own, latest, self._seen(spark, *self._days(latest, first, last), batch_id), batch_id)
            now = own.select("partition", F.col("t").alias("latest")).unionByName(latest)
            state.write_version(now.groupBy("partition").agg(F.max("latest").alias("latest")), self._dir("latest"), batch_id)
        finally:
            own.unpersist()

    def _days(self, latest: DataFrame, first: int, last: int) -> tuple[int, int]:
        """Days that can hold the first copy of a message of a batch."""
        behind = latest.agg(F.min("latest")).first()[0]
        earliest = first if behind is None else max(first, behind - LATEST_RETRY)
        return earliest // DAY - 1, last // DAY + 1

    def _append(self, own: DataFrame, latest: DataFrame, seen: DataFrame, batch_id: int) -> None:
        before = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        times = own.select("partition", "offset", "digest", "t", F.max("t").over(before).alias("before"))
        timely = times.join(F.broadcast(latest), "partition", "left").where(
            F.coalesce(F.col("t") >= F.greatest("before", "latest") - LATEST_RETRY, F.lit(True)))
        retries = find_retries(own.drop("value"), seen).join(timely, ["partition", "offset"], "left_semi")
        kept = own.join(retries, ["partition", "offset"], "left_anti")
        parsed = ingest.parse_calls(ingest.topic_lines(kept, keep=("partition", "offset")), keep=("partition", "offset")).persist()
        try:
            state.write_version(ingest.valid_calls(parsed), self._dir("calls"), batch_id)
            state.write_version(ingest.rejected_lines(parsed, ("partition", "offset")), self._dir("quarantine"), batch_id)
        finally:
            parsed.unpersist()
        remembered = own.groupBy("partition", "digest", F.floor(F.col("t") / DAY).alias("day")).agg(
            F.min("t").alias("low"), F.max("t").alias("high")).withColumn("batch_id", F.lit(batch_id))
        (remembered.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(self._dir("seen")))

    def start(self, stream: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or AVAILABLE_NOW)).start())

    def read_calls(self, spark: SparkSession) -> DataFrame:
        """``partition, offset`` and the seven call fields of every call so far."""
        return state.read_parts(spark, self._dir("calls"))
