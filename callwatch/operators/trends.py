"""How types and delays change from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: From this height on, a gap between two shares is more than chance at the 1% level.
SIGNIFICANT_GAP = 1.63
WINDOW_DAYS = 28
#: Size of a quantile sketch; the error in rank stays well below 0.01 however many are merged.
SKETCH_SIZE = 1000
EXACT = "decimal(38,0)"


def share_changes(calls: DataFrame) -> DataFrame:
    """The day on which each type's share of all calls shifted most, from ``call_type, day``.

    The gap of a day is the share of the type's calls before it minus the share of all calls
    before it. Between two days with calls of the type the gap only falls, so it is largest on such
    a day or on the day after one, and only these are looked at. Gaps are compared as whole
    numbers; of equal ones the earliest counts. One row per type; none if there are fewer than two days.
    """
    daily = calls.groupBy("call_type", "day").agg(F.count("*").alias("n")).checkpoint()
    in_time, whole = Window.partitionBy(F.lit(0)).orderBy("day"), Window.partitionBy(F.lit(0))
    days = daily.groupBy("day").agg(F.sum("n").alias("all_n")).select(
        "day", (F.sum("all_n").over(in_time) - F.col("all_n")).alias("all_before"), F.sum("all_n").over(in_time).alias("all_until"),
        F.lead("day").over(in_time).alias("next_day"), F.sum("all_n").over(whole).alias("all_calls"))
    of_type = Window.partitionBy("call_type")
    counted = daily.join(F.broadcast(days), "day").select(
        "*", F.sum("n").over(of_type).alias("n_calls"), F.sum("n").over(of_type.orderBy("day")).alias("until"))
    looked_at = counted.select("call_type", "n_calls", "all_calls", F.inline(F.array(
        F.struct(F.col("day").alias("change_day"), (F.col("until") - F.col("n")).alias("before"), F.col("all_before").alias("others")),
        F.struct(F.col("next_day").alias("change_day"), F.col("until").alias("before"), F.col("all_until").alias("others")))))
    gap = F.abs(F.col("before").cast("decimal(19,0)") * F.col("all_calls").cast("decimal(19,0)")
                - F.col("others").cast("decimal(19,0)") * F.col("n_calls").cast("decimal(19,0)")).cast(EXACT)
    candidates = looked_at.where("change_day is not null and others > 0")
    best = candidates.groupBy("call_type", "n_calls", "all_calls").agg(
        F.min(F.struct((-gap).alias("gap"), "change_day", "before", "others")).alias("best"))
    height = -F.col("best.gap").cast("double") / F.col("n_calls") / F.col("all_calls")
    return best.select("call_type", "n_calls", "best.change_day", (F.col("best.before") / F.col("best.others")).alias("share_before"),
                       ((F.col("n_calls") - F.col("best.before")) / (F.col("all_calls") - F.col("best.others"))).alias("share_after"),
                       (height * F.sqrt("n_calls") >= SIGNIFICANT_GAP).alias("is_change"))


def delay_quantiles(delays: DataFrame) -> DataFrame:
    """Median and 99th percentile of ``delay`` per ``day, area_id``, over 28 days up to each day.

    Every day of an area is summed up once in a quantile sketch; a row merges the sketches of
    its 28 days, so no call is read twice. A null area is an area. Days without calls give no row.
    """
    daily = delays.groupBy("day", "area_id").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("sketch")).checkpoint()
    later = F.explode(F.sequence(F.lit(0), F.lit(WINDOW_DAYS - 1))).alias("later")
    reached = daily.select("n", "sketch", F.col("area_id").alias("of_area"), "day", later).select(
        "n", "sketch", "of_area", F.date_add("day", F.col("later")).alias("on_day"))
    rows = daily.select("day", "area_id").join(reached, (F.col("day") == F.col("on_day")) & F.col("area_id").eqNullSafe(F.col("of_area")))
    merged = rows.groupBy("day", "area_id").agg(F.sum("n").alias("n_calls"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    estimates = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for q, name in ((0.5, "p50_seconds"), (0.99, "p99_seconds"))]
    return merged.select("day", "area_id", "n_calls", *estimates)
