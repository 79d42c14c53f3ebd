"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps with the columns
of ``docs``; the last returns the training mix, with ``taken``, the words to take from each
document. ``run`` writes every stage to the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.decontamination import without_contaminated
from callwatch.llm.language import identify
from callwatch.llm.mixing import label_weights, mix
from callwatch.llm.secret_scan import add_secret_spans, redacted
from callwatch.llm.text_join import near_duplicate_texts
from callwatch.session import work_root


def _carried(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns that a step reads, and the whole row in ``document``, out of the way of its names."""
    return docs.select(*columns, F.struct("*").alias("document"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised.

    Null texts, empty ones and texts without a letter have no language and go. Repeated rows
    are judged alike. Without any labelled text nothing is recognised.
    """
    return identify(_carried(docs, "doc_id", "text", "lang")).where("accepted").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles.

    Texts without words are in no group and stay, and so do documents without an id. Rows that
    repeat an id stay or go together.
    """
    groups = near_duplicate_texts(docs.select("doc_id", "text"), percent=80, words=5)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark text; those without words stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without_contaminated(_carried(docs, "doc_id", "text"), benchmark).select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with its secrets replaced by a mark; null and empty texts stay as they are."""
    found = add_secret_spans(_carried(docs, "text"))
    clean = found.select("document", (F.size("secret_spans") > 0).alias("changed"),
                         redacted(F.col("text"), F.col("secret_spans")).alias("text"))
    kept = {c: F.col("document")[c].alias(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in kept:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        kept["n_chars"] = F.when(F.col("changed"), length).otherwise(F.col("document.n_chars")).alias("n_chars")
    return clean.select(*kept.values())


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with ``taken``, the number of their words it takes.

    Documents without words, or without an id, are not in it. A column ``taken`` of the input
    is replaced. Of rows that repeat an id each has the highest number that one of them was given.
    """
    weights = label_weights(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    taken = mix(docs, weights).groupBy("doc_id").agg(F.max("taken").alias("taken")).where("taken > 0")
    return docs.drop("taken").join(taken, "doc_id").select(*[c for c in docs.columns if c != "taken"], "taken")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = work_root(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/corpus-{uuid4().hex}/stage-{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
