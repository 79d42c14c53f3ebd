"""Misspelled call types against distances between all pairs, on made-up labels."""

from __future__ import annotations

import random
from collections import Counter

from callwatch.operators.spelling import misspelled_types


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(labels: dict[str, int]) -> set[tuple]:
    forms = Counter()
    for label, n in labels.items():
        forms[" ".join(label.replace(" ", " ").replace("\t", " ").split(" ")).strip().lower()] += n
    found = set()
    for form, n in forms.items():
        near = [(edits(form, other), -m, other) for other, m in forms.items()
                if form and other and form != other and m >= 10 * n and abs(len(form) - len(other)) <= 2
                and [c for c in form if c.isdigit()] == [c for c in other if c.isdigit()]]
        best = min((x for x in near if x[0] <= 2), default=None)
        if best:
            found.add((form, n, best[2], -best[1], best[0]))
    return found


def test_misspellings_equal_all_pairs(spark):
    rng = random.Random(12)
    labels = {label: rng.choice([500, 5000]) for label in ("Medical Assist", "Brush Fire", "Aid", "a", "ab", "Größe 1", "Unit Code 12", "x" * 40)}
    for label in list(labels) * 60:
        typed = list(label)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(typed) + 1)
            typed[at:at + rng.randint(0, 1)] = rng.choice(["", "e", "ß", "1", "🙂"])
        labels.setdefault("".join(typed).strip() or "Aid", rng.choice([1, 40, 60]))
    labels |= {f"Unit Code {k}": k for k in range(1, 40)} | {" MEDICAL assist ": 3, "": 9, "Priority 1": 900, "Priority 2": 3}
    found = misspelled_types(spark.createDataFrame(list(labels.items()), "call_type string, n_calls long"))
    assert {tuple(r) for r in found.collect()} == expected(labels)
    assert found.count() > 100 and found.columns == ["folded_type", "n_calls", "likely_type", "likely_calls", "n_edits"]
