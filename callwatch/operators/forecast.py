"""Expected calls per hour and service area, from the calls of the same hours before.

An area's forecast is its mean per hour, moved towards the mean of the hour of the day and then
towards that of the weekday and hour. How far depends on how much these means differ beyond what
chance alone would cause, so areas with few calls keep their plain mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwatch.functions.times import microseconds

HOUR = 3_600_000_000
DAY_HOURS, WEEK_HOURS = 24, 168


def hour_number(timestamp: Column) -> Column:
    """Full hours since 1970."""
    return F.floor(microseconds(timestamp) / HOUR)


def _trusted(differences: Column, freedom: int, noise: Column) -> Column:
    """Part of the squared ``differences`` between means that chance does not explain, 0 to 1."""
    return F.when((differences > 0) & noise.isNotNull(), F.greatest(F.lit(0.0), 1 - freedom * noise / differences)).otherwise(0.0)


def weekly_forecast(loads: DataFrame, areas: DataFrame, first_hour: int, week_start: int) -> DataFrame:
    """``hour_start, area_id, n_calls, forecast, area_mean, slot_mean`` for each hour of a week.

    ``loads`` holds ``hour, area_id, n_calls`` with hours numbered by ``hour_number``; hours without
    a row had no calls. Only hours from ``first_hour`` until ``week_start`` shape the forecast; there must
    be a week of them. ``area_mean`` and ``slot_mean``, the mean of the same weekday and hour, are plain
    forecasts to compare with.
    """
    if week_start - first_hour < WEEK_HOURS:
        raise ValueError("a forecast needs the calls of a full week before it")
    hours = F.sequence(F.lit(first_hour), F.lit(week_start + WEEK_HOURS - 1))
    grid = areas.select("area_id").distinct().select("area_id", F.explode(hours).alias("hour"))
    counted = grid.join(loads, ["area_id", "hour"], "left").select(
        "area_id", "hour", F.coalesce("n_calls", F.lit(0)).cast("long").alias("n_calls"),
        F.pmod("hour", F.lit(WEEK_HOURS)).alias("slot"), (F.col("hour") < week_start).alias("known"))
    past = F.when(F.col("known"), F.col("n_calls"))
    slots = counted.groupBy("area_id", "slot").agg(
        F.count(past).alias("n"), F.sum(past).alias("calls"), F.sum(past * past).alias("squares"),
        F.max(F.when(~F.col("known"), F.struct("hour", "n_calls"))).alias("ahead"))
    area, of_day = Window.partitionBy("area_id"), Window.partitionBy("area_id", F.pmod("slot", F.lit(DAY_HOURS)))
    means = slots.select(
        "*", (F.col("calls") / F.col("n")).alias("slot_mean"), (F.sum("calls").over(of_day) / F.sum("n").over(of_day)).alias("day_mean"),
        (F.sum("calls").over(area) / F.sum("n").over(area)).alias("area_mean"))

    def spread(a: str, b: str) -> Column:
        return F.sum(F.col("n") * (F.col(a) - F.col(b)) ** 2).over(area)

    spare = F.sum("n").over(area) - WEEK_HOURS
    noise = F.when(spare > 0, F.sum(F.col("squares") - F.col("calls") * F.col("slot_mean")).over(area) / spare)
    judged = means.select("*", noise.alias("noise"), spread("day_mean", "area_mean").alias("by_day"),
                          spread("slot_mean", "day_mean").alias("by_slot"))
    forecast = (F.col("area_mean")
                + _trusted(F.col("by_day"), DAY_HOURS - 1, F.col("noise")) * (F.col("day_mean") - F.col("area_mean"))
                + _trusted(F.col("by_slot"), WEEK_HOURS - DAY_HOURS, F.col("noise")) * (F.col("slot_mean") - F.col("day_mean")))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("ahead.hour").cast("int"))
    return judged.select(start.alias("hour_start"), "area_id", "ahead.n_calls",
                         F.greatest(forecast, F.lit(0.0)).alias("forecast"), "area_mean", "slot_mean")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the summed squared errors of ``forecast, area_mean, slot_mean``."""
    return forecasts.agg(*[F.sum((F.col(c) - F.col("n_calls")) ** 2).alias(c) for c in ("forecast", "area_mean", "slot_mean")])
