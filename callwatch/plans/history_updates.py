"""Keep the stored call history current, one delivery at a time.

The history is a table of versions of days: ``call_day=.../delivery=...`` holds all calls of a
day as they stood after a delivery. A delivery reads the newest earlier version of the days it
touches and writes theirs anew; other days stay as they are. As nothing is changed in place, a
delivery that is merged again, or after a crash, writes the same versions and counts nothing twice.
Several deliveries that wait together are merged in one pass, which writes the same versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.functions.parsing import CALL_FIELDS
from callwatch.functions.times import call_time
from callwatch.operators import ingest
from callwatch.plans.archive import archive_header
from callwatch.plans.history import typed_calls
from callwatch.plans.sources import SOURCES
from callwatch.session import work_root
from callwatch.sources.tables import CALL_LINES, FEED_LINES, TOPIC_RECORDS, read_table
from callwatch.streaming import state

COUNTS = tuple(f"n_{source}" for source in SOURCES)
NO_DAY = "none"
HISTORY = ", ".join([*(f"{c} string" for c in CALL_FIELDS), *(f"{c} long" for c in COUNTS), "call_day string", "delivery string"])
#: Of each call in a version: whether its delivery brought it, and whether none before did.
MARKS = "brought boolean, is_new boolean"
#: Larger days are merged by several tasks.
ROWS_PER_TASK = 500_000


def _day_key(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(NO_DAY))


@dataclass
class StoredHistory:
    """Call history under ``folder``, with a report and a quarantine per delivery."""

    folder: str

    def _dir(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def _newest(self, spark: SparkSession, before: str | None = None) -> DataFrame:
        """Calls of the newest version of each day, or of the newest one before a delivery."""
        path = self._dir("history")
        there = state.path_exists(spark, path)
        versions = spark.read.schema(HISTORY).parquet(path) if there else spark.createDataFrame([], HISTORY)
        if before is not None:
            versions = versions.where(F.col("delivery") < before)
        newest = versions.groupBy("call_day").agg(F.max("delivery").alias("delivery"))
        return versions.join(F.broadcast(newest), ["call_day", "delivery"], "left_semi").drop("delivery")

    def merge(self, lines: DataFrame, delivery: str) -> None:
        """Merge the ``source, value`` lines of one delivery."""
        self.merge_all(lines.withColumn("delivery", F.lit(delivery)), [delivery])

    def merge_all(self, lines: DataFrame, deliveries: Sequence[str]) -> None:
        """Merge ``delivery, source, value`` lines as if one delivery came after the other.

        Deliveries are merged in the order of their names; none between them may be stored
        already, unless it is among them. A call repeated within a delivery is one call, and its
        counts say how often each source brought it. Malformed lines go to the quarantine of
        their delivery.
        """
        spark, deliveries = lines.sparkSession, sorted(deliveries)
        work_root(spark)
        parsed = ingest.clean_call_types(ingest.parse_calls(lines, keep=("delivery", "source"))).withColumns({
            "call_day": _day_key(F.to_date(call_time(F.col("date_time")))),
            "raw_line": F.when(F.col("is_malformed"), F.col("raw_line"))}).persist(StorageLevel.DISK_ONLY)
        try:
            days = self._write_versions(parsed.where("not is_malformed"), deliveries)
            rejected = ingest.rejected_lines(parsed, keep=("delivery", "source")).persist()
            try:
                versions = spark.read.schema(f"{HISTORY}, {MARKS}").parquet(self._dir("history")).where("brought")
                for number, delivery in enumerate(deliveries, 1):
                    touched = F.broadcast(days.where(F.array_contains("touched", number)).select("call_day"))
                    report = versions.where(F.col("delivery") == delivery).join(touched, "call_day", "left_semi").groupBy("call_day").agg(
                        F.count_if("is_new").alias("n_new"), F.count_if(~F.col("is_new")).alias("n_known"))
                    report.write.mode("overwrite").parquet(f"{self._dir('report')}/delivery={delivery}")
                    rejected.where(F.col("delivery") == delivery).drop("delivery").write.mode("overwrite").parquet(
                        f"{self._dir('quarantine')}/delivery={delivery}")
            finally:
                rejected.unpersist()
        finally:
            parsed.unpersist()

    def _write_versions(self, calls: DataFrame, deliveries: list[str]) -> DataFrame:
        """Write each day as it stands after each delivery that touches it.

        Returns ``call_day, touched, parts``: the numbers of those deliveries, from 1. All calls
        of a part of a day meet in one task, which makes every version of them.
        """
        names = F.array(*[F.lit(d) for d in deliveries])
        brought = calls.select(*CALL_FIELDS, "call_day", F.array_position(names, F.col("delivery")).alias("number"),
                               *[(F.col("source") == source).cast("long").alias(f"n_{source}") for source in SOURCES])
        known = self._newest(calls.sparkSession, deliveries[0]).withColumn("number", F.lit(0).cast("long"))
        rows = brought.unionByName(known)
        days = rows.groupBy("call_day").agg(
            F.array_sort(F.collect_set(F.when(F.col("number") > 0, F.col("number")))).alias("touched"),
            F.ceil(F.count("*") / ROWS_PER_TASK).alias("parts")).where(F.size("touched") > 0).checkpoint()
        part = F.pmod(F.xxhash64(*CALL_FIELDS), F.col("parts")).alias("part")
        parts = rows.join(F.broadcast(days.select("call_day", "parts")), "call_day").select(*rows.columns, part).repartition("call_day", "part")
        after = F.explode(F.filter("touched", lambda number: number >= F.col("number"))).alias("after")
        versions = parts.join(F.broadcast(days.select("call_day", "touched")), "call_day").select(*parts.columns, after)
        merged = versions.groupBy(*CALL_FIELDS, "call_day", "part", "after").agg(
            *[F.sum(c).alias(c) for c in COUNTS], F.min("number").alias("first"), F.max("number").alias("last"))
        (merged.select(*CALL_FIELDS, *COUNTS, (F.col("last") == F.col("after")).alias("brought"), (F.col("first") == F.col("after")).alias("is_new"),
                       "call_day", F.element_at(names, F.col("after").cast("int")).alias("delivery"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("call_day", "delivery").parquet(self._dir("history")))
        return days

    def read(self, spark: SparkSession) -> DataFrame:
        """The history as it stands, with the time and place of each call read."""
        return typed_calls(self._newest(spark))

    def report(self, spark: SparkSession) -> DataFrame:
        """``delivery, call_day, n_new, n_known`` of every delivery and day with delivered calls."""
        found = spark.read.schema("call_day string, n_new long, n_known long, delivery string").parquet(self._dir("report"))
        return found.withColumn("call_day", F.when(F.col("call_day") != NO_DAY, F.col("call_day").cast("date")))


def monthly_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """``month, source, value`` of every line, by when it was uploaded, received or sent."""
    archive = ingest.drop_header(read_table(spark, table_dir, CALL_LINES), archive_header(spark, table_dir))
    topic = ingest.topic_lines(read_table(spark, table_dir, TOPIC_RECORDS), keep=("timestamp",))
    parts = [(archive, "archive", "file_time"), (read_table(spark, table_dir, FEED_LINES), "feed", "recv_time"), (topic, "topic", "timestamp")]
    dated = [lines.select(F.trunc(F.to_date(time), "month").cast("string").alias("month"), F.lit(source).alias("source"), "value")
             for lines, source, time in parts]
    return dated[0].unionByName(dated[1]).unionByName(dated[2])


def merge_all_months(spark: SparkSession, table_dir: str, folder: str) -> StoredHistory:
    """Merge the stored tables, one delivery a month, into a history under ``folder``."""
    history = StoredHistory(folder)
    lines = monthly_lines(spark, table_dir).withColumnRenamed("month", "delivery").where("delivery is not null")
    history.merge_all(lines, [row["delivery"] for row in lines.select("delivery").distinct().collect()])
    return history


def call_history_updates(spark: SparkSession, table_dir: str) -> DataFrame:
    """New and known calls per monthly delivery and call day."""
    report = merge_all_months(spark, table_dir, f"{work_root(spark)}/history-{uuid4().hex}").report(spark)
    return report.select(F.col("delivery").cast("date").alias("delivery_month"), "call_day", "n_new", "n_known")
