"""Forecasts of calls per hour and area, on made-up loads and the stored topic."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from callwatch.operators.forecast import forecast_errors, weekly_forecast
from callwatch.plans import topic

FIRST, WEEK = 470_000, 470_000 + 20 * 168


def forecast_of(spark, counts):
    """Forecast of areas given as arrays of calls per hour, and its errors."""
    rows = [(FIRST + k, area, int(n)) for area, series in counts.items() for k, n in enumerate(series) if n]
    loads = spark.createDataFrame(rows, "hour long, area_id long, n_calls long")
    areas = spark.createDataFrame([(a,) for a in counts], "area_id long")
    made = weekly_forecast(loads, areas, FIRST, WEEK)
    return made.collect(), forecast_errors(made).first()


def test_patterns_are_used_and_noise_is_not(spark):
    rng = np.random.default_rng(5)
    hours = np.arange(FIRST, WEEK + 168)
    daily = 6 + 5 * np.sin(hours * 2 * np.pi / 24)
    weekly = np.where(hours % 168 < 48, 12.0, 2.0)
    for rates, best in ((np.full(len(hours), 0.4), "area_mean"), (daily, "slot_mean"), (weekly, "slot_mean")):
        rows, errors = forecast_of(spark, {a: rng.poisson(rates) for a in range(6)} | {9: np.zeros(len(hours))})
        assert len(rows) == 7 * 168 and all(r.forecast >= 0 for r in rows)
        assert all(r.forecast == 0 for r in rows if r.area_id == 9)
        assert errors.forecast <= 1.02 * errors[best]
        assert errors.forecast <= 1.02 * min(errors.area_mean, errors.slot_mean)


def test_plain_means_and_later_calls(spark):
    rng = np.random.default_rng(6)
    series = rng.poisson(3, WEEK - FIRST + 168)
    before = {r.hour_start: r for r in forecast_of(spark, {1: series})[0]}
    for k, (hour, r) in enumerate(sorted(before.items())):
        assert hour == datetime(1970, 1, 1) + timedelta(hours=WEEK + k)
        assert r.n_calls == series[WEEK - FIRST + k]
        assert r.area_mean == pytest.approx(series[:-168].mean())
        assert r.slot_mean == pytest.approx(series[k:-168:168].mean())
    series[-168:] = 50
    assert all(before[r.hour_start].forecast == r.forecast for r in forecast_of(spark, {1: series})[0])


def test_less_than_a_week_is_refused(spark):
    empty = spark.createDataFrame([], "hour long, area_id long, n_calls long")
    with pytest.raises(ValueError, match="full week"):
        weekly_forecast(empty, empty, 10, 100)


def test_stored_topic(spark, small_dir, scratch):
    rows, errors = topic.write_load_forecast(spark, small_dir, scratch)
    rows, errors = rows.collect(), errors.first()
    assert set(Counter(r.area_id for r in rows).values()) == {168}
    assert errors.forecast <= 1.05 * min(errors.area_mean, errors.slot_mean)
    days = defaultdict(int)
    for r in rows:
        days[r.hour_start.date()] += 1
    latest = topic.messages(spark, small_dir).selectExpr("max(timestamp)").first()[0].date()
    assert sorted(days) == [latest - timedelta(days=k) for k in range(7, 0, -1)]
