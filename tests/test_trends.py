"""Shifts of type shares and quantiles of delays against plain Python, on made-up calls."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from callwatch.operators.trends import delay_quantiles, share_changes

START = date(2024, 2, 20)


def changes(calls):
    days, types = Counter(d for _, d in calls), Counter(t for t, _ in calls)
    found = {}
    for kind, n in types.items():
        own = Counter(d for t, d in calls if t == kind)
        best = None
        for day in sorted(days)[1:]:
            before, others = sum(c for d, c in own.items() if d < day), sum(c for d, c in days.items() if d < day)
            gap = abs(Fraction(before, n) - Fraction(others, len(calls)))
            if best is None or gap > best[0]:
                best = gap, day, before / others, (n - before) / (len(calls) - others)
        if best:
            found[kind] = (n, *best[1:], float(best[0]) * n**0.5 >= 1.63)
    return found


def test_share_changes_equal_a_look_at_every_day(spark):
    rng = random.Random(2)
    calls = [(rng.choice("abcdefgh"), START + timedelta(days=rng.randrange(90))) for _ in range(2500)]
    calls += [("more", START + timedelta(days=40 + rng.randrange(50))) for _ in range(150)] + [("once", START), ("last", START + timedelta(days=89))]
    found = {r[0]: tuple(r)[1:] for r in share_changes(spark.createDataFrame(calls, "call_type string, day date")).collect()}
    wanted = changes(calls)
    assert found.keys() == wanted.keys()
    for kind, row in wanted.items():
        assert found[kind] == (*row[:2], pytest.approx(row[2]), pytest.approx(row[3]), row[4])
    assert found["more"][4] and found["more"][1] >= START + timedelta(days=40)
    steady = [(kind, START + timedelta(days=k)) for k in range(60) for kind in "aabccc"]
    assert not any(r.is_change for r in share_changes(spark.createDataFrame(steady, "call_type string, day date")).collect())
    single = spark.createDataFrame([("a", START)] * 3, "call_type string, day date")
    assert share_changes(single).collect() == []


def test_delay_quantiles_stay_within_the_allowed_rank(spark):
    rng = random.Random(3)
    rows = [(START + timedelta(days=rng.randrange(70)), rng.choice([1, 2, None]), rng.choice([rng.expovariate(0.01), -5.0, 3.0])) for _ in range(40_000)]
    rows = [r for r in rows if r[1] != 2 or r[0].day % 9 == 0]
    of = defaultdict(list)
    for day, area, delay in rows:
        of[area].append((day, delay))
    found = delay_quantiles(spark.createDataFrame(rows, "day date, area_id long, delay double")).collect()
    assert {(r.day, r.area_id) for r in found} == {r[:2] for r in rows}
    for row in found:
        delays = [x for d, x in of[row.area_id] if timedelta(0) <= row.day - d < timedelta(days=28)]
        assert row.n_calls == len(delays)
        for q, estimate in ((0.5, row.p50_seconds), (0.99, row.p99_seconds)):
            assert estimate in delays
            assert sum(x < estimate for x in delays) <= (q + 0.01) * len(delays)
            assert sum(x <= estimate for x in delays) >= (q - 0.01) * len(delays)
