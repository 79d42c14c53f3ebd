"""The additive quality model: accuracy on unseen texts, scores against plain table look-ups, odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from callwatch.llm.quality import FEATURES, fit_quality_model, score_documents, text_features, train

SCHEMA = "doc_id long, text string, score double, held_out string, good int"


def text(rng: random.Random, good: bool) -> str:
    """Plain sentences, or words in capitals with runs of marks."""
    words = ["".join(rng.choice("aeiorstnl") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(5, 120))]
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + rng.choice(["!!", "$$$", ""]) for w in words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [(k, text(rng, k % 4 > 0), 9.0, "own", 5) for k in range(600)]


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], int(r[0] % 4 > 0)) for r in rows] + [(3, None), (None, 1)], "doc_id long, quality int")


def test_unseen_documents_are_told_apart(spark, rows, labels):
    odd = [(1000, None), (1001, ""), (1002, "ok " * 200_000), (1003, rows[1][1]), (1003, rows[1][1]), (None, "é\n\n")]
    documents = spark.createDataFrame(rows + [(k, t, None, None, None) for k, t in odd], SCHEMA)
    found = score_documents(documents, labels).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 1000]
    assert len(held) > 80
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in held]) > 0.97
    scores = {r.doc_id: r.score for r in found}
    assert scores[1003] == scores[1] and scores[1000] == scores[1001]


def test_scores_are_sums_of_table_values(spark, rows, labels):
    model = fit_quality_model(spark.createDataFrame(rows, SCHEMA), labels)
    assert len(model.pairs) == 8
    for _, body, *_ in rows[:40]:
        features = text_features(body.encode())
        place = [sum(edge <= x for edge in edges) for edges, x in zip(model.edges, features, strict=True)]
        total = model.base + sum(table[k] for table, k in zip(model.tables, place, strict=True))
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            total += table[model.coarse[i][place[i]]][model.coarse[j][place[j]]]
        assert model.scores(np.array([features]))[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_pair_tables_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    good = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(int)
    model = train(features[:3000], good[:3000])
    assert model.pairs[0] == (0, 1)
    assert np.mean((model.scores(features[3000:]) > 0.5) == good[3000:]) > 0.95


def test_features_of_a_small_text():
    found = dict(zip(FEATURES, text_features(b"Ab 12!\nAb 12!\n"), strict=True))
    assert found["capitals"] == 0.5 and found["word_length"] == 2.5 and found["distinct_words"] == 0.5
    assert found["repeated_lines"] == pytest.approx(1 / 3) and found["marked_words"] == 0.5
    assert not any(text_features(b""))


def test_without_labels_or_documents(spark, rows, labels):
    nothing = spark.createDataFrame([], SCHEMA)
    assert score_documents(nothing, labels).collect() == []
    found = score_documents(spark.createDataFrame(rows[:5], SCHEMA), labels.where("false")).collect()
    assert {r.score for r in found} == {0.5}
    alike = score_documents(spark.createDataFrame(rows[:9], SCHEMA), labels.where("quality = 1")).collect()
    assert all(r.predicted == 1 for r in alike)
