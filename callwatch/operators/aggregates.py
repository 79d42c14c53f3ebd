"""Call counts and type frequencies.

Every aggregate here is a count or a mergeable sketch, so Spark combines rows map-side
before the shuffle and a hot call type costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwatch.functions.cleaning import clean_type
from callwatch.functions.parsing import CALL_FIELDS


def count_rows(df: DataFrame, name: str = "n_lines") -> DataFrame:
    """One row with the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def type_frequency(calls: DataFrame, type_col: str = "call_type") -> DataFrame:
    """``call_type, n_calls`` per distinct type, compared exactly; null is one group."""
    return calls.groupBy(F.col(type_col).alias("call_type")).agg(F.count(F.lit(1)).alias("n_calls"))


def clean_frequency_from_raw(raw_frequency: DataFrame) -> DataFrame:
    """Cleaned type frequency from a raw one: clean the (few) raw types, then add up.

    Equal to cleaning every call first, at the cost of one row per raw type.
    """
    return (
        raw_frequency.where(F.col("call_type").isNotNull())
        .groupBy(clean_type(F.col("call_type")).alias("call_type"))
        .agg(F.sum("n_calls").cast("long").alias("n_calls"))
    )


def type_cardinality(parsed: DataFrame) -> DataFrame:
    """``n_raw_types, n_clean_types`` from all parsed rows (malformed ones included).

    Raw types count the null group of malformed lines; cleaned types count valid calls.
    One pass over the calls; the second step runs on the per-type aggregate.
    """
    raw = type_frequency(parsed)
    return raw.agg(
        F.count(F.lit(1)).alias("n_raw_types"),
        F.count_distinct(clean_type(F.col("call_type"))).alias("n_clean_types"),
    )


def type_variant_map(valid: DataFrame) -> DataFrame:
    """``raw_type, clean_type, n_calls`` per raw type among valid calls."""
    return (
        type_frequency(valid)
        .select(
            F.col("call_type").alias("raw_type"),
            clean_type(F.col("call_type")).alias("clean_type"),
            F.col("n_calls"),
        )
    )


# Order of calls inside a group: time, incident, address, coordinates, location.
CALL_SORT_FIELDS = ("date_time", "incident_id", "address", "latitude", "longitude", "report_location")


def call_sort_key() -> Column:
    """Struct whose natural order is the order of calls within a group."""
    return F.struct(*[F.col(name) for name in CALL_SORT_FIELDS], F.col("call_type"))


def group_calls(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and cleaned type: ``n_calls`` and ``calls``, every call with duplicates, sorted.

    Groups are bounded by the keys (one file or one micro-batch), never by a whole table:
    a call type alone would put a third of all calls into one array.
    """
    grouped = cleaned.groupBy(*keys, "call_type").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sort_array(F.collect_list(call_sort_key())).alias("_calls"),
    )
    return grouped.select(
        *keys, "call_type", "n_calls",
        F.transform(F.col("_calls"), lambda x: F.struct(*[x[name].alias(name) for name in CALL_FIELDS])).alias("calls"),
    )


def month_of(ts: Column) -> Column:
    """First day of the calendar month of a timestamp."""
    return F.to_date(F.date_trunc("month", ts))


def interval_start(ts: Column, interval_ms: int) -> Column:
    """Timestamp rounded down to a multiple of the interval since 1970-01-01 00:00:00.

    This is the start of Spark's tumbling event-time window, which does not depend on the
    session time zone for timestamps without time zone.
    """
    return F.window(ts, f"{int(interval_ms)} milliseconds").start
