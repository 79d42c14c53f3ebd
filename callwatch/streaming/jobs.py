"""Streaming jobs besides the monitor: replay, ingest, running totals and estimates.

Every job takes a streaming DataFrame (archive lines, feed lines or topic messages), an
output folder and a checkpoint folder. Jobs with several outputs, or state kept as a
table, use ``foreachBatch`` and write per batch id with overwrite, so a retried batch
is applied once. Single-output aggregates use Spark's state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callwatch.functions.formatting import coordinate_number
from callwatch.functions.times import hour_start
from callwatch.operators import aggregates, areas, ingest, sketches
from callwatch.operators.ordering import with_position_bounded
from callwatch.streaming import state

AVAILABLE_NOW = {"availableNow": True}


def _start(stream: DataFrame, handler, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- archive replay ---------------------------------------------------------------------

@dataclass
class ReplayLines:
    """Writes the lines of replayed archive files without header lines.

    Every file is one batch: ``batch_id`` is its 0-based rank by modification time, then
    name, over the whole run, whether a micro-batch carries one file or many. A micro-batch is
    one write; reading ranks the files. So that files with only header lines take a rank too,
    the first line of every file is stored, with a null ``value`` if it is a header line.
    """

    output_dir: str
    header: str | None

    @property
    def lines_dir(self) -> str:
        return f"{self.output_dir.rstrip('/')}/lines"

    def process_batch(self, lines: DataFrame, epoch: int) -> None:
        value = F.col("value") if self.header is None else F.when(F.col("value") != self.header, F.col("value"))
        stored = lines.select("file_name", "file_time", "line_no", value.alias("value"))
        state.write_version(stored.where("value is not null or line_no = 1"), self.lines_dir, epoch, part="epoch")

    def start(self, stream: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(stream, self.process_batch, checkpoint_dir, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.schema(_REPLAYED).parquet(self.lines_dir)
        files = stored.where("line_no = 1").select("epoch", "file_time", "file_name")
        ranked = with_position_bounded(files, [F.col(c) for c in files.columns], name="_rank")
        batches = ranked.select("epoch", "file_name", (F.col("_rank") - 1).alias("batch_id"))
        return stored.where("value is not null").join(batches, ["epoch", "file_name"]).select("batch_id", "file_name", "value")


_REPLAYED = "file_name string, file_time timestamp, line_no int, value string, epoch long"


# -- ingest -----------------------------------------------------------------------------

@dataclass
class CallIngest:
    """Appends valid calls to a call table and malformed lines to a quarantine.

    ``keep`` names the columns that say where a line came from (``file_name`` for
    archives, ``partition, offset`` for the topic). Each batch is written under its batch
    id with overwrite, so after any number of restarts every line is in exactly one table
    exactly once. One pass writes both tables, as the two partitions of each batch.
    """

    output_dir: str
    keep: tuple[str, ...]
    header: str | None = None
    value_col: str = "value"

    @property
    def lines_dir(self) -> str:
        return f"{self.output_dir.rstrip('/')}/lines"

    @property
    def columns_dir(self) -> str:
        return f"{self.output_dir.rstrip('/')}/columns"

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_calls(ingest.drop_header(lines, self.header, self.value_col), self.keep, self.value_col)
        # A valid call is stored as its fields, a malformed line as its text.
        rows = parsed.withColumn("raw_line", F.when(F.col("is_malformed"), F.col("raw_line")))
        if batch_id == 0:
            # An empty table with the columns, for readers before the first line has come.
            lines.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(self.columns_dir)
        state.write_version(rows, self.lines_dir, batch_id, partition_by=("is_malformed",))

    def start(self, stream: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(stream, self.process_batch, checkpoint_dir, trigger)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(spark.read.parquet(self.columns_dir).schema).parquet(self.lines_dir).drop("batch_id")

    def read_calls(self, spark: SparkSession) -> DataFrame:
        return ingest.valid_calls(self._stored(spark))

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return ingest.rejected_lines(self._stored(spark), self.keep)


# -- running totals in the state store ----------------------------------------------------

def running_totals(calls: DataFrame) -> DataFrame:
    """Streaming count per cleaned type; keys never expire. Needs complete output mode."""
    return aggregates.type_frequency(calls)


def start_running_totals(messages: DataFrame, output_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running totals of a topic stream, saved with the checkpoint and resumed from it.

    The state store holds one counter per type. After every batch the whole totals table
    replaces the output (complete mode), so a retried batch rewrites the same table.
    """
    calls = ingest.prepare_calls(ingest.message_values(messages, keep=()), None, False, value_col="value_text")

    def write(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(output_dir)

    return (
        running_totals(calls).writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


@dataclass
class AreaHours:
    """Calls per hour and service area, kept right as late messages arrive.

    A message counts in the hour of its own timestamp. The state store keeps one counter per
    hour and area; every batch writes the counters it changed, and the largest one is current.
    """

    output_dir: str

    def start(self, messages: DataFrame, service_areas: DataFrame, checkpoint_dir: str,
              trigger: dict | None = None) -> StreamingQuery:
        values = ingest.message_values(messages, keep=("timestamp",))
        calls = ingest.parse_valid_calls(values, keep=("timestamp",), value_col="value_text").select(
            hour_start(F.col("timestamp")).alias("hour_start"),
            coordinate_number(F.col("latitude")).alias("lat"),
            coordinate_number(F.col("longitude")).alias("lon"),
        )
        loads = areas.with_area(calls, service_areas).groupBy("hour_start", "area_id").agg(
            F.count(F.lit(1)).alias("n_calls"))

        def write(changed: DataFrame, batch_id: int) -> None:
            state.write_version(changed, self.output_dir, batch_id)

        return (
            loads.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """``hour_start, area_id, n_calls``; ``area_id`` is null for calls in no area."""
        changes = state.read_parts(spark, self.output_dir)
        return changes.groupBy("hour_start", "area_id").agg(F.max("n_calls").alias("n_calls"))


@dataclass
class MergedTotals:
    """Keeps a type-totals table by merging every batch's counts into it.

    Version N of the table is version N-1 with the batch's counts added by type; an
    untouched type keeps its total and ``last_batch_id``.
    """

    output_dir: str

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        calls = ingest.prepare_calls(ingest.message_values(messages, keep=()), None, False, value_col="value_text")
        counts = aggregates.type_frequency(calls)
        previous = state.read_version(spark, self.output_dir, batch_id - 1, state.TOTALS_SCHEMA)
        state.write_version(state.merge_counts(previous, counts, batch_id), self.output_dir, batch_id)

    def start(self, stream: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(stream, self.process_batch, checkpoint_dir, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        return state.read_latest(spark, self.output_dir, state.TOTALS_SCHEMA)


# -- estimates --------------------------------------------------------------------------

_SKETCH_SCHEMA = T.StructType([
    T.StructField("sketch", T.BinaryType()),
    T.StructField("n_incidents_est", T.DoubleType()),
])


@dataclass
class DistinctIncidents:
    """Running estimate of distinct non-empty incident numbers on a topic stream.

    The state is one HyperLogLog sketch; each batch unions its own sketch into it.
    """

    output_dir: str
    lg_k: int = sketches.SKETCH_LG_K

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        calls = ingest.parse_valid_calls(ingest.message_values(messages, keep=()), value_col="value_text")
        incident = F.when(F.col("incident_id") != "", F.col("incident_id"))
        batch = calls.agg(sketches.distinct_sketch(incident, self.lg_k).alias("sketch"))
        previous = state.read_version(spark, self.output_dir, batch_id - 1, _SKETCH_SCHEMA).select("sketch")
        merged = previous.unionByName(batch).agg(sketches.merge_sketches(F.col("sketch")).alias("sketch"))
        state.write_version(
            merged.select("sketch", sketches.sketch_estimate(F.col("sketch")).alias("n_incidents_est")),
            self.output_dir, batch_id,
        )

    def start(self, stream: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(stream, self.process_batch, checkpoint_dir, trigger)

    def read_all(self, spark: SparkSession) -> DataFrame:
        return state.read_all(spark, self.output_dir, _SKETCH_SCHEMA).select("batch_id", "n_incidents_est")

    def read(self, spark: SparkSession) -> DataFrame:
        return state.read_latest(spark, self.output_dir, _SKETCH_SCHEMA).select("n_incidents_est")


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("call_type", T.StringType()),
    T.StructField("n_calls", T.LongType()),
])


@dataclass
class TopTypes:
    """Most frequent cleaned types of a topic stream, in bounded state.

    The state is a Misra-Gries summary of at most ``capacity`` counters; each counter
    under-counts by at most N / (capacity + 1) for N valid calls so far.
    """

    output_dir: str
    capacity: int = 2000
    top: int = 20

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        calls = ingest.prepare_calls(ingest.message_values(messages, keep=()), None, False, value_col="value_text")
        counts = aggregates.type_frequency(calls)
        previous = state.read_version(spark, self.output_dir, batch_id - 1, _SUMMARY_SCHEMA)
        summary = sketches.misra_gries_merge(previous, counts, self.capacity)
        state.write_version(summary, self.output_dir, batch_id)

    def start(self, stream: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(stream, self.process_batch, checkpoint_dir, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """The ``top`` largest counters: ``call_type, n_calls_est``."""
        summary = state.read_latest(spark, self.output_dir, _SUMMARY_SCHEMA)
        return (
            summary.orderBy(F.col("n_calls").desc(), F.col("call_type").asc())
            .limit(self.top)
            .select("call_type", F.col("n_calls").cast("double").alias("n_calls_est"))
        )
