"""Column expressions and table readers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.session import work_root

SPACE_SEPARATED = r"[^\x20\x09-\x0D]+"


def stored_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One stored table, in a session that has a folder for checkpoints."""
    work_root(spark)
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return stored_table(spark, table_dir, "documents")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPACE_SEPARATED), F.lit(0)))


def text_key(text: Column) -> Column:
    """128-bit key of a text, to tell apart rows that share a document id."""
    return F.md5(F.coalesce(F.concat(F.lit("t"), text), F.lit("")))
