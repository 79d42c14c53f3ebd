"""Batch jobs over the stored topic messages (``topic_records``)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.functions.formatting import coordinate_number
from callwatch.functions.times import call_time, microseconds
from callwatch.operators import ingest
from callwatch.operators import topic as topic_ops
from callwatch.operators.areas import with_area
from callwatch.operators.forecast import WEEK_HOURS, forecast_errors, hour_number, weekly_forecast
from callwatch.operators.trends import delay_quantiles
from callwatch.session import work_root
from callwatch.sources.tables import SERVICE_AREAS, TOPIC_RECORDS, read_table


def messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored topic messages."""
    return read_table(spark, table_dir, TOPIC_RECORDS)


def message_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``topic, partition, offset, value_text``: values decoded, keys dropped."""
    return ingest.message_values(messages(spark, table_dir))


def partition_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per partition: messages, null values, valid and malformed calls, offsets, latest time."""
    return topic_ops.partition_summary(messages(spark, table_dir))


def retry_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages repeating an earlier message (same key and value) of their partition."""
    return topic_ops.retry_duplicates(messages(spark, table_dir))


def undecodable_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages whose value is not well-formed UTF-8, with its size in bytes."""
    return topic_ops.undecodable_values(messages(spark, table_dir))


def arrival_delays(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long calls take to reach the topic: median and 99th percentile per area over 28 days."""
    work_root(spark)
    lines = ingest.topic_lines(messages(spark, table_dir), keep=("timestamp",))
    calls = ingest.parse_valid_calls(lines, keep=("timestamp",)).select(
        "timestamp", call_time(F.col("date_time")).alias("call_time"), coordinate_number(F.col("latitude")).alias("lat"),
        coordinate_number(F.col("longitude")).alias("lon")).where("call_time is not null")
    delay = (microseconds(F.col("timestamp")) - microseconds(F.col("call_time"))) / 1e6
    placed = with_area(calls, read_table(spark, table_dir, SERVICE_AREAS))
    return delay_quantiles(placed.select(F.to_date("timestamp").alias("day"), "area_id", delay.alias("delay")))


def write_load_forecast(spark: SparkSession, table_dir: str, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Forecast each area's calls for the last seven full days before the latest message's date.

    Writes ``forecast`` (see ``weekly_forecast``) and ``errors``, its error beside those of two plain
    forecasts, under ``output_dir`` and returns both. Both are empty when the messages reach back less
    than a week before the forecast week. A rerun replaces them.
    """
    stored = messages(spark, table_dir)
    areas = read_table(spark, table_dir, SERVICE_AREAS)
    values = ingest.message_values(stored, keep=("timestamp",))
    calls = ingest.parse_valid_calls(values, keep=("timestamp",), value_col="value_text").select(
        hour_number(F.col("timestamp")).alias("hour"), coordinate_number(F.col("latitude")).alias("lat"),
        coordinate_number(F.col("longitude")).alias("lon"))
    loads = with_area(calls, areas).where("area_id is not null").groupBy("hour", "area_id").agg(F.count("*").alias("n_calls"))

    week = F.date_sub(F.to_date(F.max("timestamp")), 7).cast("timestamp_ntz")
    span = stored.agg(hour_number(F.min("timestamp")).alias("first"), hour_number(week).alias("week"),
                      (F.min("timestamp") <= week - F.expr("interval 7 days")).alias("enough")).first()
    if span["enough"]:
        forecasts = weekly_forecast(loads, areas, span["first"], span["week"])
    else:
        forecasts = weekly_forecast(loads, areas.limit(0), 0, WEEK_HOURS)
    paths = f"{output_dir}/forecast", f"{output_dir}/errors"
    forecasts.write.mode("overwrite").parquet(paths[0])
    forecast_errors(spark.read.parquet(paths[0])).write.mode("overwrite").parquet(paths[1])
    return spark.read.parquet(paths[0]), spark.read.parquet(paths[1])


def area_load_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expected and true calls per hour and service area in the last full week, to plan crews."""
    forecasts, _ = write_load_forecast(spark, table_dir, f"{work_root(spark)}/load-forecast-{uuid4().hex}")
    return forecasts.select("hour_start", "area_id", "n_calls", "forecast")
