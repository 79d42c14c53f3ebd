"""Per-batch state and output tables for ``foreachBatch`` jobs.

State that must outlive a micro-batch (running totals, seen types, sketches, summaries)
is a small table written once per micro-batch under ``<folder>/<part>=<N>``. Micro-batch
N reads version N-1 and writes version N with overwrite, so a retried or replayed batch
recomputes the same version from the same input and is applied exactly once. Outputs are
written the same way. The folder must be kept or discarded together with the query's
checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_PART = "batch_id"


def batch_path(folder: str, batch_id: int, part: str = DEFAULT_PART) -> str:
    return f"{folder.rstrip('/')}/{part}={int(batch_id)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def write_version(df: DataFrame, folder: str, batch_id: int, part: str = DEFAULT_PART,
                  partition_by: Sequence[str] = ()) -> None:
    """Write (or rewrite) the version of ``batch_id``."""
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id, part), partitionBy=list(partition_by) or None)


def write_versions(tables: dict[str, DataFrame], batch_id: int, part: str = DEFAULT_PART) -> None:
    """Write the version of ``batch_id`` of several folders at the same time.

    The tables of a micro-batch are small, so one after the other they would mostly wait for
    the start and end of each job. A failed write is raised once all have ended.
    """
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        writes = [pool.submit(inheritable_thread_target(df.sparkSession)(write_version), df, folder, batch_id, part)
                  for folder, df in tables.items()]
    for write in writes:
        write.result()


def read_version(spark: SparkSession, folder: str, batch_id: int, schema: T.StructType,
                 part: str = DEFAULT_PART) -> DataFrame:
    """Version ``batch_id``, or an empty table before the first batch.

    A missing version raises: continuing without it would restart the state at zero.
    """
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(folder, batch_id, part))


def read_all(spark: SparkSession, folder: str, schema: T.StructType, part: str = DEFAULT_PART) -> DataFrame:
    """Every version, with its ``part`` column (empty when nothing was written)."""
    full = T.StructType([*schema.fields, T.StructField(part, T.LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def read_parts(spark: SparkSession, folder: str, part: str = DEFAULT_PART) -> DataFrame:
    """Every version's rows without the ``part`` column (schema taken from the files)."""
    return spark.read.parquet(folder).drop(part)


def latest_batch_id(spark: SparkSession, folder: str, part: str = DEFAULT_PART) -> int | None:
    """Highest batch id with a complete version, from the folder listing alone."""
    if not path_exists(spark, folder):
        return None
    fs, hadoop_path = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    ids = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(part + "=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return max(ids) if ids else None


def read_latest(spark: SparkSession, folder: str, schema: T.StructType, part: str = DEFAULT_PART) -> DataFrame:
    """The version of the highest batch id (empty when nothing was written)."""
    last = latest_batch_id(spark, folder, part)
    return read_version(spark, folder, -1 if last is None else last, schema, part)


TOTALS_SCHEMA = T.StructType([
    T.StructField("call_type", T.StringType()),
    T.StructField("n_calls", T.LongType()),
    T.StructField("last_batch_id", T.LongType()),
])


def merge_counts(previous: DataFrame, counts: DataFrame, batch_id: int) -> DataFrame:
    """Totals after adding one batch's ``call_type, n_calls`` counts.

    Existing types grow by their batch count, new types are inserted, untouched types
    keep their total and ``last_batch_id``. Both inputs hold one row per type.
    """
    batch = counts.select("call_type", F.col("n_calls").alias("_add"))
    merged = previous.join(batch, "call_type", "full_outer")
    return merged.select(
        "call_type",
        (F.coalesce(F.col("n_calls"), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0))).cast("long").alias("n_calls"),
        F.when(F.col("_add").isNotNull(), F.lit(int(batch_id)))
        .otherwise(F.col("last_batch_id")).cast("long").alias("last_batch_id"),
    )
