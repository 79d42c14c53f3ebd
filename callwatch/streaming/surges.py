"""Surges on the live feed: bursts of calls in one service area.

Calls of an area belong to one burst while each comes at most a minute after the one before.
All calls within the same minute of an area surely do, so they are counted first, and only
one row per minute and area is chained. Bursts that may still go on are kept as
state; the others are reported as soon as the feed has moved on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callwatch.functions.formatting import coordinate_number
from callwatch.functions.times import microseconds
from callwatch.operators import areas, ingest
from callwatch.streaming import state
from callwatch.streaming.jobs import AVAILABLE_NOW

QUIET = "INTERVAL '60' SECOND"
LEAST_CALLS = 5
BURSTS = "area_id long, surge_start timestamp_ntz, surge_end timestamp_ntz, n_calls long"


def area_calls(lines: DataFrame, service_areas: DataFrame) -> DataFrame:
    """``recv_time, area_id`` of every valid feed call, once per area it lies in."""
    calls = ingest.parse_valid_calls(lines, keep=("recv_time",)).select(
        "recv_time", coordinate_number(F.col("latitude")).alias("lat"), coordinate_number(F.col("longitude")).alias("lon"))
    return areas.with_area(calls, service_areas).where("area_id is not null").select("recv_time", "area_id")


def chain_bursts(calls: DataFrame, open_bursts: DataFrame) -> DataFrame:
    """Bursts made of ``open_bursts`` and of new ``recv_time, area_id``."""
    minutes = calls.groupBy("area_id", F.floor(microseconds(F.col("recv_time")) / 60_000_000).alias("minute")).agg(
        F.min("recv_time").alias("surge_start"), F.max("recv_time").alias("surge_end"), F.count("*").alias("n_calls")).drop("minute")
    parts = minutes.unionByName(open_bursts)
    in_area = Window.partitionBy("area_id").orderBy("surge_start", "surge_end")
    fresh = F.col("surge_start") > F.lag("surge_end").over(in_area) + F.expr(QUIET)
    numbered = parts.withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int")).withColumn("burst", F.sum("fresh").over(in_area))
    return numbered.groupBy("area_id", "burst").agg(
        F.min("surge_start").alias("surge_start"), F.max("surge_end").alias("surge_end"), F.sum("n_calls").alias("n_calls")).drop("burst")


@dataclass
class AreaSurges:
    """Reports bursts of five or more calls per service area from a feed in order of receipt."""

    output_dir: str

    def _dir(self, name: str) -> str:
        return f"{self.output_dir.rstrip('/')}/{name}"

    def start(self, lines: DataFrame, service_areas: DataFrame, checkpoint_dir: str,
              trigger: dict | None = None) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            schema = spark.createDataFrame([], BURSTS).schema
            before = state.read_version(spark, self._dir("open"), batch_id - 1, schema)
            bursts = chain_bursts(area_calls(batch, service_areas), before).persist()
            try:
                latest = batch.agg(F.max("recv_time").alias("latest"))
                known = bursts.join(F.broadcast(latest), how="left").withColumn(
                    "ended", F.coalesce(F.col("latest") > F.col("surge_end") + F.expr(QUIET), F.lit(False))).drop("latest")
                ended = known.where(F.col("ended") & (F.col("n_calls") >= LEAST_CALLS)).drop("ended")
                state.write_version(ended, self._dir("surges"), batch_id)
                state.write_version(known.where("not ended").drop("ended"), self._dir("open"), batch_id)
            finally:
                bursts.unpersist()

        return (lines.writeStream.foreachBatch(process_batch).option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or AVAILABLE_NOW)).start())

    def read(self, spark: SparkSession) -> DataFrame:
        """Every surge so far: those that have ended, and those that the end of the feed left open."""
        schema = spark.createDataFrame([], BURSTS).schema
        still_open = state.read_latest(spark, self._dir("open"), schema).where(F.col("n_calls") >= LEAST_CALLS)
        return state.read_all(spark, self._dir("surges"), schema).drop("batch_id").unionByName(still_open)
