"""Retries, surges and delivery delays on made-up streams, cut into different batches."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from callwatch.sources.topic import MESSAGE_SCHEMA, stored_topic_stream
from callwatch.streaming import jobs
from callwatch.streaming.retries import CallsWithoutRetries

START = datetime(2024, 3, 1)
AREA_SCHEMA = "area_id long, min_latitude double, max_latitude double, min_longitude double, max_longitude double"
# Two made-up areas that overlap between latitudes 1 and 2.
AREAS = [(1, 0.0, 2.0, 0.0, 1.0), (2, 1.0, 3.0, 0.0, 1.0)]


def write_parts(spark, rows, schema, folder, parts, run):
    """Deliver ``rows`` in order, in ``parts`` rounds, and run the job after each."""
    for k in range(parts):
        own = rows[len(rows) * k // parts:len(rows) * (k + 1) // parts]
        spark.createDataFrame(own, schema).coalesce(1).write.mode("append").parquet(folder)
        run()


def messages():
    """Messages of three partitions, offsets in turn, with retries at many distances in time."""
    rng, rows, times = random.Random(8), [], [START] * 3
    for offset in range(600):
        for partition in range(3):
            times[partition] += timedelta(minutes=rng.choice([1, 60, 300]))
            back = timedelta(hours=rng.choice([0, 0, 0, 23, 24, 25, 160, 200]))
            key = rng.choice([None, b"", b"k"])
            value = rng.choice([None, b"", f"a,b,c,1,2,,I{rng.randrange(40)}".encode(), b"1,2,3,4,5,6,7,8"])
            rows.append(("t", partition, offset, times[partition] - back, 0, key, value))
    return rows


def calls_without_retries(rows):
    kept, seen, latest = set(), defaultdict(list), {}
    for _, partition, offset, time, _, key, value in rows:
        copies = seen[partition, key, value]
        late = partition in latest and time < latest[partition] - timedelta(days=7)
        if (late or not any(abs(time - t) <= timedelta(days=1) for t in copies)) and value not in (None, b"1,2,3,4,5,6,7,8"):
            kept.add((partition, offset))
        copies.append(time)
        latest[partition] = max(latest.get(partition, time), time)
    return kept


@pytest.mark.parametrize("parts", [1, 4])
def test_retries_are_dropped_however_the_stream_is_cut(spark, scratch, parts):
    rows, job = messages(), CallsWithoutRetries(f"{scratch}/out")
    write_parts(spark, rows, MESSAGE_SCHEMA, f"{scratch}/in", parts,
                lambda: jobs.run_to_end(job.start(stored_topic_stream(spark, f"{scratch}/in"), f"{scratch}/checkpoint")))
    found = [(r.partition, r.offset) for r in job.read_calls(spark).collect()]
    assert len(found) == len(set(found)) and set(found) == calls_without_retries(rows)


def test_a_repeated_batch_changes_nothing(spark, scratch):
    rows, job = messages()[:300], CallsWithoutRetries(f"{scratch}/out")
    for batch, part in enumerate((rows[:150], rows[150:])):
        for _ in range(2):
            job.process_batch(spark.createDataFrame(part, MESSAGE_SCHEMA), batch)
    assert {(r.partition, r.offset) for r in job.read_calls(spark).collect()} == calls_without_retries(rows)


def feed_lines():
    rng, rows, time = random.Random(9), [], START
    for _ in range(900):
        time += timedelta(seconds=rng.choice([0, 1, 20, 59.5, 60, 60.5, 61]))
        rows.append((time, rng.choice(["a,b,c,0.5,0.5,,I1", "a,b,c,1.5,0.5,,I1", "a,b,c,9,9,,I1", "a,b,c,N/A,,,", "1,2,3,4,5,6,7,8"])))
    return [*rows, *[(time + timedelta(seconds=30), "a,b,c,2.5,0.5,,I1")] * 6]


def surges(rows):
    found = []
    for area, low, high, *_ in AREAS:
        times = [t for t, line in rows if line.count(",") == 6 and line.split(",")[3] != "N/A" and low <= float(line.split(",")[3]) <= high]
        burst = times[:1]
        for t in [*times[1:], datetime.max]:
            if t - burst[-1] > timedelta(seconds=60):
                found += [(area, burst[0], burst[-1], len(burst))] if len(burst) >= 5 else []
                burst = []
            burst.append(t)
    return sorted(found)
