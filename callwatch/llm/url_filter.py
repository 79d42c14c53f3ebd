"""URL filter: allow and block rules, and trust spread over links between hosts.

Rules name a host, with its subdomains, and the start of a path; the longest that fits a
URL decides. Hosts that no rule covers are judged by the link graph. Trust starts at hosts
most of whose pages are allowed and follows links (what trusted hosts link to is trusted);
distrust starts at hosts most of whose pages are blocked and runs against the links (who
links to blocked hosts is not). Both are personalised PageRank, computed by joins over host edges. Besides links
between pages, a host and its parent domain are joined by an edge both ways.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.llm.columns import lower_ascii, stored_table

ABSOLUTE_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host followed by the start of a path, such as ``example.com/en/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)


DEFAULT_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty when it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matched_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string, verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        this = F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(host, path), this).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """``from_host, to_host`` of every link from a page to another host, each pair once."""
    host, _ = host_and_path(F.col("url"))
    linked = pages.where(F.contains("html", F.lit("//")) & F.col("html").rlike(ABSOLUTE_LINK))
    return (linked.select(host.alias("from_host"), F.explode(F.regexp_extract_all(
                "html", F.lit(ABSOLUTE_LINK), F.lit(1))).alias("to_host"))
            .select("from_host", lower_ascii(F.col("to_host")).alias("to_host"))
            .where("from_host <> '' and to_host <> '' and from_host <> to_host").distinct())


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("target").alias("source"), F.col("source").alias("target"))


def _edges(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``kind, source, target, share``: links for trust, reversed links for distrust."""
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = hosts.select("host", parent.alias("parent")).where("parent <> ''")
    plain = links.select(F.col("from_host").alias("source"), F.col("to_host").alias("target"))
    domain = family.select(F.col("host").alias("source"), F.col("parent").alias("target"))
    both = domain.unionByName(_reversed(domain))
    edges = reduce(DataFrame.unionByName, [
        plain.unionByName(both).withColumn("kind", F.lit("trust")),
        _reversed(plain).unionByName(both).withColumn("kind", F.lit("distrust"))]).distinct()
    degree = edges.groupBy("kind", "source").agg((1 / F.count("*")).alias("share"))
    return edges.join(degree, ["kind", "source"])


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of ``kind, host, seed``: rank flows over edges, and back to seeds.

    Rank flows until every host that a seed reaches has some, and four more rounds change no
    host's rank by more than ``tolerance`` of it. Hosts far from all seeds have little rank, but
    trust and distrust are compared host by host. Each four rounds are checkpointed.

    What flows in circles within a group of hosts shrinks by ``damping`` a round, so its sum is
    known early. It is added once, after eight rounds; the later rounds correct the rest.
    """
    ahead = damping ** 4 / (1 - damping ** 4)
    ranks = seeds.select("kind", "host", F.col("seed").alias("rank")).checkpoint()
    start = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("rank")).checkpoint()
    for block in count(1):
        before = ranks
        for _ in range(4):
            sent = (ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
                    .select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")))
            ranks = sent.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        both = ranks.withColumn("old", F.lit(0.0)).unionByName(
            before.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("old")))
        moved = both.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old"))
        if moved.where(F.abs(F.col("rank") - F.col("old")) > tolerance * F.abs("rank")).isEmpty():
            return ranks
        if block == 2:
            ranks = moved.select("kind", "host", (F.col("rank") + ahead * (F.col("rank") - F.col("old"))).alias("rank")).checkpoint()


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, threshold: float = 1.0) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust`` to ``page_id, url`` of each page.

    Where no rule fits, a host is blocked when its distrust exceeds ``threshold`` times its
    trust; hosts that neither reaches are allowed, and so are pages without a host.
    Repeated pages each get their own row; an empty table gives none.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "_rule", matched_rule(F.col("host"), F.col("path"), rules))
    hosts = judged.where("host <> ''").groupBy("host").agg(
        F.count(F.when(F.col("_rule.verdict") == "allow", 1)).alias("allowed"),
        F.count(F.when(F.col("_rule.verdict") == "block", 1)).alias("blocked"), F.count("*").alias("n")).checkpoint()
    seeds = hosts.select("host", F.when(F.col("allowed") * 2 > F.col("n"), "trust").when(
        F.col("blocked") * 2 > F.col("n"), "distrust").alias("kind"), F.lit(1.0).alias("seed")).where("kind is not null")
    ranks = propagate(seeds, _edges(hosts, host_links(pages)).checkpoint())
    scores = ranks.groupBy(F.col("host").alias("_host")).agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")])
    joined = judged.join(scores, judged["host"] == scores["_host"], "left")
    by_links = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return joined.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", by_links).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether to keep each page, by rule or by the standing of its host."""
    return filter_urls(stored_table(spark, table_dir, "pages"))
