"""The history merged month by month against the history built at once."""

from __future__ import annotations

import os
from collections import Counter
from callwatch.plans import history_updates

SCHEMA = "source string, value string"


def files_of(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names
            if name.endswith(".parquet")}


def test_a_delivery_leaves_other_days_alone_and_counts_once(spark, scratch):
    """Made-up calls of three days; the second delivery is merged twice."""
    first = [("feed", f"a,Aid,2024-01-0{d} 10:00:00,1,2,,I{d}") for d in (1, 2)] + [("feed", "a,Aid,,,,,I9")]
    second = [("topic", "a,Aid,2024-01-02 10:00:00,1,2,,I2")] * 2 + [("topic", "b,Aid,2024-01-03 10:00:00,1,2,,I3"), ("topic", "1,2,3,4,5,6,7,8")]
    stored = history_updates.StoredHistory(f"{scratch}/history")
    stored.merge(spark.createDataFrame(first, SCHEMA), "2024-01")
    before = files_of(f"{scratch}/history/history")
    results = []
    for _ in range(2):
        stored.merge(spark.createDataFrame(second, SCHEMA), "2024-02")
        results.append((sorted(map(str, stored.read(spark).collect())), sorted(map(str, stored.report(spark).collect()))))
    assert results[0] == results[1]
    after = files_of(f"{scratch}/history/history")
    assert before.items() <= after.items()
    assert {path.split("call_day=")[1].split("/")[0] for path in after.keys() - before.keys()} == {"2024-01-02", "2024-01-03"}
    counts = {r.incident_id: (r.n_archive, r.n_feed, r.n_topic) for r in stored.read(spark).collect()}
    assert counts == {"I1": (0, 1, 0), "I2": (0, 1, 2), "I3": (0, 0, 1), "I9": (0, 1, 0)}
    assert {(r.delivery, str(r.call_day), r.n_new, r.n_known) for r in stored.report(spark).collect()} == {
        ("2024-01", "2024-01-01", 1, 0), ("2024-01", "2024-01-02", 1, 0), ("2024-01", "None", 1, 0),
        ("2024-02", "2024-01-02", 0, 1), ("2024-02", "2024-01-03", 1, 0)}


def test_waiting_deliveries_are_merged_as_if_one_by_one(spark, scratch):
    """Made-up deliveries; the last two are merged one by one and together, into the same stored first one."""
    lines = {
        "2024-01": [("feed", "a,Aid,2024-01-01 10:00:00,1,2,,I1"), ("feed", "b,Aid,2024-01-02 10:00:00,1,2,,I2"), ("feed", "1,2,3,4,5,6,7,8")],
        "2024-02": [("topic", "a,Aid,2024-01-01 10:00:00,1,2,,I1"), ("archive", "c,Aid,2024-01-01 11:00:00,1,2,,I3"), ("topic", None)],
        "2024-03": [("feed", "d,Aid,2024-01-01 12:00:00,1,2,,I4"), ("archive", "c,Aid,2024-01-01 11:00:00,1,2,,I3"), ("feed", "e,Aid,,,,,I5")],
    }
    one_by_one, together = [history_updates.StoredHistory(f"{scratch}/{name}") for name in ("one", "all")]
    for delivery, rows in lines.items():
        one_by_one.merge(spark.createDataFrame(rows, SCHEMA), delivery)
    together.merge(spark.createDataFrame(lines["2024-01"], SCHEMA), "2024-01")
    later = [(delivery, *row) for delivery in ("2024-03", "2024-02") for row in lines[delivery]]
    together.merge_all(spark.createDataFrame(later, f"delivery string, {SCHEMA}"), ["2024-03", "2024-02"])
    for table in ("history", "report", "quarantine"):
        one, both = [Counter(map(str, spark.read.parquet(f"{scratch}/{name}/{table}").collect())) for name in ("one", "all")]
        assert one == both
        assert one
    assert {(r.delivery, str(r.call_day), r.n_new, r.n_known) for r in together.report(spark).collect()} == {
        ("2024-01", "2024-01-01", 1, 0), ("2024-01", "2024-01-02", 1, 0), ("2024-02", "2024-01-01", 1, 1),
        ("2024-03", "2024-01-01", 1, 1), ("2024-03", "None", 1, 0)}
