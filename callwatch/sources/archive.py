"""Archive folders of gzip-compressed CSV export files.

Each file is read whole (``wholetext``) and split into lines on the line feed only, so a
carriage return inside a line stays part of it and a byte-order mark before the first
line is kept: Hadoop's line reader would drop that mark, and the header test needs it.
A file is one row until it is exploded into numbered lines; export files hold a few
thousand lines, and gzip files are read by one task each anyway because they do not split.
Spark packs many small files into one partition up to ``spark.sql.files.maxPartitionBytes``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from fnmatch import fnmatch
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def relative_name(file_path: Column, base_dir: str) -> Column:
    """File path relative to ``base_dir`` (the full path for files outside it).

    Local folders may be given without a scheme; Spark reports files as URIs, with spaces and
    other special characters percent-encoded, and these are decoded.
    """
    base = base_dir.rstrip("/") + "/"
    path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    if "://" not in base and not base.startswith("file:"):
        path = F.regexp_replace(path, r"\Afile:(?://)?", "")
    return F.when(path.startswith(F.lit(base)), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)


def file_lines(files: DataFrame, base_dir: str) -> DataFrame:
    """Whole-file rows (``value`` and Spark's ``_metadata``) to one row per line.

    Columns: ``file_name`` (relative to ``base_dir``), ``file_time`` (modification time),
    ``line_no`` (from 1) and ``value``. A final line feed ends the last line and does not
    start another; an empty file has no lines.
    """
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, char_length(value) - 1)")).otherwise(text)
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select(
        relative_name(F.col("_metadata.file_path"), base_dir).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.posexplode(lines).alias("_pos", "value"),
    ).select("file_name", "file_time", (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def read_archive_lines(spark: SparkSession, paths: str | Iterable[str], base_dir: str) -> DataFrame:
    """Lines of every text file under the given files, folders or globs.

    Columns: ``file_name, file_time, line_no, value``. Blank lines are rows with an empty
    value; nothing is trimmed, dropped or merged. The codec follows each file's extension.
    """
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(_as_list(paths))
    )
    return file_lines(files, base_dir)


def _check_all_are_read(spark: SparkSession, folder: str, file_pattern: str, max_depth: int) -> None:
    """Fail if the folder holds files that the stream would pass over."""
    everything = spark.read.format("text").option("recursiveFileLookup", "true").load(folder).inputFiles()
    scheme = re.compile(r"\A[a-z0-9]+:(//[^/]*)?")
    root = scheme.sub("", folder).rstrip("/") + "/"
    for path in everything:
        *folders, name = scheme.sub("", unquote(path)).removeprefix(root).split("/")
        if len(folders) > max_depth or not fnmatch(name, file_pattern):
            raise ValueError(f"{path} isn't named {file_pattern} at most {max_depth} folders below {folder}")


def archive_stream(spark: SparkSession, folder: str, base_dir: str, files_per_batch: int = 1,
                   file_pattern: str = "*.*", max_depth: int = 16) -> DataFrame:
    """The archive folder as a stream of lines, files ordered by modification time, then path.

    ``files_per_batch`` files are taken per micro-batch. Files added later are picked up
    by the next run on the same checkpoint. The age limit is lifted so that files
    uploaded long after their calls are still read. Spark orders files by time alone and
    leaves equal times as it lists them; matches of a glob are listed by path, so the files
    are named by ``file_pattern`` at up to ``max_depth`` folders below ``folder``. A file outside
    that pattern is an error, not a silent loss.
    """
    # Spark lists matches of a glob in one task each, unless told otherwise: thousands of tasks that do next to nothing.
    tasks = 2 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, tasks)
    _check_all_are_read(spark, folder, file_pattern, max_depth)
    levels = ",".join("*/" * depth + file_pattern for depth in range(max_depth + 1))
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .load(f"{folder.rstrip('/')}/{{{levels}}}")
    )
    return file_lines(files, base_dir)
