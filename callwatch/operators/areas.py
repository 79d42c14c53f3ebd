"""Which service areas a call lies in.

Areas are rectangles with their borders included. They are a short configuration table, so
they are sent to every task and the calls stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _covers() -> Column:
    return F.col("lat").between(F.col("min_latitude"), F.col("max_latitude")) & F.col("lon").between(
        F.col("min_longitude"), F.col("max_longitude"))


def with_area(calls: DataFrame, areas: DataFrame) -> DataFrame:
    """Every call (``lat``, ``lon``) once per area it lies in, or once with a null ``area_id``."""
    bounds = areas.select("area_id", "min_latitude", "max_latitude", "min_longitude", "max_longitude")
    return calls.join(F.broadcast(bounds), _covers(), "left").select(*calls.columns, "area_id")


def outside_areas(calls: DataFrame, areas: DataFrame) -> DataFrame:
    """The calls with both coordinates that lie in no area."""
    located = calls.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.join(F.broadcast(areas), _covers(), "left_anti")
