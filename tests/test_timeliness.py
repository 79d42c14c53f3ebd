"""Call-time reading and the timeliness jobs against a plain-Python model."""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import brute
import pandas as pd
import pytest
from callwatch.plans import timeliness

ISO = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
US = re.compile(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M")


def model_time(text):
    for pattern, fmt in ((ISO, "%Y-%m-%d %H:%M:%S"), (US, "%m/%d/%Y %I:%M:%S %p")):
        if pattern.fullmatch(text):
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def model_shape(text):
    if text == "":
        return "empty"
    return "iso" if ISO.fullmatch(text) else "us" if US.fullmatch(text) else "other"


# Made-up call times, valid and not.
TIMES = ["2024-03-10 02:30:00", "03/10/2024 02:30:00 AM", "12/31/2023 12:05:09 AM", "12/31/2023 12:05:09 PM",
         "02/30/2024 10:00:00 AM", "2024-13-01 00:00:00", "2024-01-01T00:00:00", "", " 2024-01-01 00:00:00",
         "13/01/2024 01:00:00 PM", "01/01/2024 13:00:00 PM", "01/01/2024 00:00:00 AM"]


@pytest.fixture(scope="module", params=["small", "odd"])
def table_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_upload_lag(spark, table_dir):
    lines = pd.read_parquet(f"{table_dir}/call_lines.parquet")
    s = pd.read_parquet(f"{table_dir}/monitor_settings.parquet").set_index("monitor_name")
    header = s.loc["archive_batch", "header_line"]
    per_file = defaultdict(list)
    upload = {}
    for r in lines.itertuples():
        upload[r.file_name] = r.file_time.to_pydatetime()
        if r.value == header:
            continue
        f = brute.split_line(r.value)
        if f is not None:
            per_file[r.file_name].append(model_time(f[2]))
    got = {r["file_name"]: r for r in timeliness.upload_lag(spark, table_dir).collect()}
    assert set(got) == set(per_file)
    for name, times in per_file.items():
        dated = [t for t in times if t is not None]
        r = got[name]
        assert (r["n_calls"], r["n_dated"]) == (len(times), len(dated))
        if not dated:
            assert r["median_lag_hours"] is None and not r["is_late"]
            continue
        assert (r["oldest_call_time"], r["newest_call_time"]) == (min(dated), max(dated))
        lags = [int((upload[name] - t).total_seconds() // 1) if (upload[name] - t).total_seconds() >= 0
                else -int((t - upload[name]).total_seconds() // 1) for t in dated]
        median = statistics.median(lags) / 3600
        assert r["median_lag_hours"] == pytest.approx(median, abs=1e-6)
        assert r["is_late"] == (median > timeliness.LATE_AFTER_HOURS)


def test_time_formats(spark, table_dir):
    lines = pd.read_parquet(f"{table_dir}/call_lines.parquet")
    s = pd.read_parquet(f"{table_dir}/monitor_settings.parquet").set_index("monitor_name")
    header = s.loc["archive_batch", "header_line"]
    expected = Counter()
    valid = Counter()
    for v in lines.value[lines.value != header]:
        f = brute.split_line(v)
        if f is not None:
            expected[model_shape(f[2])] += 1
            valid[model_shape(f[2])] += model_time(f[2]) is not None
    got = {r["time_shape"]: (r["n_calls"], r["n_valid_times"])
           for r in timeliness.time_formats(spark, table_dir).where("source = 'archive'").collect()}
    assert got == {k: (n, valid[k]) for k, n in expected.items()}
