"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Budgets of one or more whole source sizes take that many
complete epochs; the rest is filled by Efraimidis-Spirakis sampling: each document draws an
exponential key scaled by its quality weight, and documents are taken in key order until
the budget is reached. The order is never sorted as a whole: keys are counted in narrow
ranges, ranges below the cut are taken entirely, and only the range at the cut is sorted.
Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwatch.llm.columns import read_documents, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE_OF_ALL = 1.5
MAX_EPOCHS = 2.0
DOCUMENTS_PER_RANGE = 200


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE_OF_ALL,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Word budget of each source in ``source, source_size, n_docs``.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide ``share`` of
    all words. None exceeds ``max_epochs`` times its size: those whose limit is lowest for
    their weight stop there, and the others divide what is left by weight. The windows
    span all sources, one row each.
    """
    ordered = sizes.withColumn("at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("at") - 1, F.lit(len(weights))))
    limited = ordered.select("source", "source_size", "n_docs", weight.alias("w"),
                             (F.col("source_size") * max_epochs).alias("limit"))
    all_rows = Window.partitionBy(F.lit(1))
    by_ratio = all_rows.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("w").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = limited.withColumn("level", (F.sum("source_size").over(all_rows) * share - before) / rest)
    first_open = F.min(F.when(F.col("limit") / F.col("w") > F.col("level"), F.struct(
        (F.col("limit") / F.col("w")).alias("ratio"), F.col("level").alias("level")))).over(all_rows)
    return (levelled.withColumn("first_open", first_open)
            .select("source", "source_size", "n_docs",
                    F.when(F.col("first_open").isNull(), F.col("limit"))
                    .otherwise(F.least("limit", F.col("first_open.level") * F.col("w"))).alias("target")))


def sample_key(seed: str = "mix"):
    """Position of a document in its source's draw, in (0, 1): a monotone image of its key.

    The exponential key is ``-ln(u) / weight`` with ``u`` from a hash of the document, so
    reruns agree; ``1 - exp(-key)`` spreads the keys evenly over (0, 1).
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "copy"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return 1 - F.exp(F.log(u) / F.col("weight"))


def mix(documents: DataFrame, quality: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE_OF_ALL,
        max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``documents``.

    ``quality`` holds ``doc_id, weight``; documents without one weigh 1, repeated ones their
    highest, and weights at or below zero count as very small. ``taken`` counts the words
    the mix takes, repeats included: the document at the cut gives only the words still
    missing. Null and empty texts have size 0 and give nothing; a null source is a source.
    """
    best = quality.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("weight").alias("weight"))
    sized = documents.select("doc_id", "source", word_count(F.col("text")).cast("long").alias("size"))
    sized = sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies"))
    sized = (sized.join(best, "doc_id", "left")
             .select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
                     F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-6)).alias("weight"))
             .withColumn("key", sample_key()).checkpoint())

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = (targets.withColumn("epochs", epochs.cast("long"))
            .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
            .withColumn("ranges", F.ceil(F.col("n_docs") / DOCUMENTS_PER_RANGE)).checkpoint())

    def same_source(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
        other = right.select(F.col("source").alias("_source"), *columns)
        return left.join(other, left["source"].eqNullSafe(other["_source"]), "left").drop("_source")

    drawn = same_source(sized, plan, ["source_size", "target", "epochs", "budget", "ranges"])
    drawn = drawn.withColumn("range", F.least(F.floor(F.col("key") * F.col("ranges")), F.col("ranges") - 1))
    in_range = drawn.groupBy("source", "range", "budget").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("range")
    cut = (in_range.withColumn("before", F.sum("words").over(running) - F.col("words"))
           .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("words") > F.col("budget")))
           .groupBy("source").agg(F.min(F.struct("range", "before")).alias("cut")))
    drawn = same_source(drawn, cut, ["cut"])
    at_cut = F.coalesce(F.col("range") == F.col("cut.range"), F.lit(False))
    below = F.col("cut").isNull() | (F.col("range") < F.col("cut.range"))
    order = Window.partitionBy("source", "range").orderBy("key", "doc_id", "copy").rowsBetween(Window.unboundedPreceding, -1)
    edge = drawn.where(at_cut).withColumn("ahead", F.col("cut.before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.col("budget") - F.col("ahead")))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    whole = F.col("epochs") * F.col("size")
    return edge.select(*columns, (whole + part).alias("taken")).unionByName(
        drawn.where(~at_cut).select(*columns, (whole + F.when(below, F.col("size")).otherwise(F.lit(0))).alias("taken")))


def label_weights(labels: DataFrame, good: float = 2.0, poor: float = 0.5) -> DataFrame:
    """Sampling weight of each labelled document: ``good`` for quality 1, ``poor`` for 0."""
    weight = F.when(F.col("quality") > 0, F.lit(good)).otherwise(F.lit(poor))
    return labels.where(F.col("quality").isNotNull()).select("doc_id", weight.alias("weight"))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that a training mix takes from each document."""
    weights = label_weights(spark.read.parquet(f"{table_dir}/labels.parquet"))
    return mix(read_documents(spark, table_dir), weights).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
