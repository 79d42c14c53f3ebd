"""The call history, the jobs that read it, and the report by first lines, on small made-up calls."""

from __future__ import annotations
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from callwatch.functions.formatting import coordinate_number
from callwatch.operators.areas import outside_areas, with_area
from callwatch.plans import first_line_report
from callwatch.sources.topic import stored_topic_stream
from callwatch.streaming import jobs

AREA_SCHEMA = "area_id long, min_latitude double, max_latitude double, min_longitude double, max_longitude double"
# Two made-up areas that share a border at latitude 1.
AREAS = [(1, 0.0, 1.0, 0.0, 1.0), (2, 1.0, 2.0, 0.0, 1.0)]


@pytest.fixture(scope="module", params=["small", "odd"])
def table_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_coordinates_as_numbers(spark):
    texts = ["41.5", " -95.25 ", "", "N/A", "4,5", "1e1", "."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(coordinate_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [41.5, -95.25, None, None, None, 10.0, None]


def test_areas_include_their_borders(spark):
    calls = spark.createDataFrame([(1, 1.0, 0.5), (2, 0.5, 0.0), (3, 3.0, 0.5), (4, None, 0.5)], "i int, lat double, lon double")
    areas = spark.createDataFrame(AREAS, AREA_SCHEMA)
    got = {(r["i"], r["area_id"]) for r in with_area(calls, areas).collect()}
    assert got == {(1, 1), (1, 2), (2, 1), (3, None), (4, None)}
    assert [r["i"] for r in outside_areas(calls, areas).collect()] == [3]


def test_first_lines_are_headers_of_their_own_file(spark):
    # Made-up files: a header twice, a call as first line, the other file's header as a call.
    lines = [("a", 1, "h,type"), ("a", 2, "x,Fire"), ("a", 3, "h,type"), ("b", 2, "x,Fire"), ("b", 3, "h,type"),
             ("b", 5, "x,Fire"), ("c", 1, None), ("c", 2, "1,2,3,4,5,6,7,8"), ("c", 3, 'x,"Fi-re"')]
    report = first_line_report.first_line_report(spark.createDataFrame(lines, "file_name string, line_no int, value string"))
    assert {tuple(r) for r in report.headers.collect()} == {("a", "h,type"), ("b", "x,Fire"), ("c", None)}
    assert report.n_lines == 4
    assert {tuple(r) for r in report.cleaned.collect()} == {("Fire", 2), ("type", 1)}
    assert [tuple(r) for r in report.malformed.collect()] == [("c", 2, "1,2,3,4,5,6,7,8")]


def test_late_messages_correct_their_hour(spark, scratch):
    def message(offset, when, lat):
        line = f"x,Fire,2024-01-01 00:00:00,{lat},0.5,,F1"
        return ("calls", 0, offset, when, 0, None, line.encode())

    schema = "topic string, partition int, offset long, timestamp timestamp_ntz, timestamp_type int, key binary, value binary"
    first, second = datetime(2024, 1, 1, 5, 59, 59), datetime(2024, 1, 1, 6, 0)
    rounds = [[message(0, first, "0.5"), message(1, second, "1.0")], [message(2, first, "0.5"), message(3, second, "N/A")]]
    job = jobs.AreaHours(f"{scratch}/out")
    areas = spark.createDataFrame(AREAS, AREA_SCHEMA)
    for rows in rounds:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.run_to_end(job.start(stored_topic_stream(spark, f"{scratch}/in"), areas, f"{scratch}/checkpoint"))
    five, six = datetime(2024, 1, 1, 5), datetime(2024, 1, 1, 6)
    assert {tuple(r) for r in job.read(spark).collect()} == {(five, 1, 2), (six, 1, 1), (six, 2, 1), (six, None, 1)}
