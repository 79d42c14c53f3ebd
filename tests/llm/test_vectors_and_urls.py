"""Embedding groups against all pairs, URL rules, link trust and components.

Hosts and links are made up for these tests.
"""

from __future__ import annotations

import sys
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

import brute_texts as brute
from callwatch.llm import embeddings, url_filter
from callwatch.llm.components import connected_components


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres + rng.normal(scale=0.05, size=centres.shape) for _ in range(5)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    expected = brute.groups(range(len(vectors)), lambda a, b: close[a, b])
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id < 900} == {
        k: (int(close[k].sum()) - 1, expected[k]) for k in range(len(vectors))}
    assert {(r.n_links, r.component_id == r.vec_id, r.kept) for r in found if r.vec_id >= 900} == {(0, True, True)}
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicate_vectors(empty).count() == 0


@pytest.mark.parametrize("per_cell", [4096, 40])
def test_no_link_is_lost_when_few_directions_hold_the_variance(spark, monkeypatch, per_cell):
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", per_cell, raising=False)
    monkeypatch.setattr(embeddings, "BLOCK", 300)
    rng = np.random.default_rng(2)
    scale = 1 / np.arange(1, 65)
    base = rng.normal(size=(1000, 64)) * scale
    vectors = np.concatenate([base, base + 0.4 * rng.normal(size=base.shape) * scale])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(table).collect()}
    assert [found[k] for k in range(len(vectors))] == expected.tolist()


def test_urls_are_judged_by_rule_then_by_links(spark):
    rows = [
        (1, "https://WWW.Example.com/en/a?x#y", ""), (2, "http://example.com/en/b", ""), (3, "http://a.com?q=1", ""),
        (4, None, None), (5, "no scheme", ""), (6, "http://x.net/es/1", ""), (7, "http://x.net/es/2", ""),
        (8, "http://farm.org/1", '<a href="//x.net/es/1">'), (9, "http://calm.org/1", '<a href="/own">'),
        (9, "http://calm.org/1", '<a href="/own">'),
    ]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    result = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(rows)
    assert result == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("example.com", "/en/b", "example.com/en/", "block"),
        3: ("a.com", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("x.net", "/es/1", "net/es/", "block"), 7: ("x.net", "/es/2", "net/es/", "block"),
        8: ("farm.org", "/1", None, "block"), 9: ("calm.org", "/1", None, "allow")}
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(0, "http://x.net/es/1", "")]
    rows += [(k, f"http://h{k}.org/", f'<a href="//{"x.net" if k == 1 else f"h{k - 1}.org"}/">') for k in range(1, 13)]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.verdict for r in found} == {"block"}
    # One way without loss: each host has 0.85 of the distrust of the one it links to.
    assert {r.page_id: round(r.distrust, 5) for r in found} == {k: round(0.15 * 0.85 ** k, 5) for k in range(13)}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 60)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{k: 100 for k in range(100, 161)}, **{k: 7 for k in range(20, 60)}, 7: 7}
