"""Streaming jobs on small inputs the tests write themselves, with restarts.

The archive files are cut from the small ``call_lines`` table plus a few made-up files;
the topic and feed files from the small ``topic_records`` and ``feed_lines`` tables.
Every job runs with ``availableNow``; "restart" means a second run on the same
checkpoint after more files arrive, which must give the same result as one run.
"""

from __future__ import annotations

import gzip
import os
from collections import Counter, defaultdict
from datetime import datetime

import brute
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callwatch.operators import ingest
from callwatch.sources.archive import archive_stream
from callwatch.streaming import jobs

HEADER = "Street Address,Call Type,Received At,Lat,Lon,Map Point,Incident No"

# Made-up archive files: (name, modification time in seconds, lines).
MADE_UP_FILES = [
    ("archive/x/a.csv.gz", 1_000, [HEADER, 'p,"Aid, Call",t1,1,2,"(1, 2)",I1', "q,Brush Fire,t2,,,,I2"]),
    ("archive/x/b.csv.gz", 2_000, [HEADER]),
    ("archive/x/c.csv.gz", 3_000, [HEADER, "r,Aid- Call,t0,47.53125,-122.30005,,I3", "bad,1,2,3,4,5,6,7,8", "",
                                   "q,Brush Fire,t2,,,,I2", HEADER]),
    ("archive/x/d.csv.gz", 3_000, ["\ufeff" + HEADER, "s,Fire-Alarm,t9, x ,abc,,I4"]),
]


def _write_archive(root, files):
    for name, mtime, lines in files:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wb") as out:
            out.write("".join(line + "\n" for line in lines).encode("utf-8"))
        os.utime(path, (mtime, mtime))


def _model_batches(files, fire_only=False):
    """Per batch (file rank): list of cleaned valid calls."""
    ordered = sorted(files, key=lambda f: (f[1], f[0]))
    batches = []
    for _, _, lines in ordered:
        calls = []
        for line in lines:
            if line == HEADER:
                continue
            f = brute.split_line(line)
            if f is not None:
                f[1] = brute.clean(f[1])
                if not fire_only or brute.is_fire(f[1]):
                    calls.append(f)
        batches.append(calls)
    return batches


def _sample_archive_files(small_dir, n_files=6):
    lines = pd.read_parquet(f"{small_dir}/call_lines.parquet")
    names = sorted(lines.file_name.unique())[:n_files]
    out = []
    for name in names:
        part = lines[lines.file_name == name].sort_values("line_no")
        mtime = (part.file_time.iloc[0] - pd.Timestamp("1970-01-01")).total_seconds()
        out.append((name, mtime, list(part.value)))
    return out


def _collect_monitor(spark, monitor):
    groups = {(r["batch_id"], r["call_type"]): [[c[f] for f in brute.FIELDS] for c in r["calls"]]
              for r in monitor.groups(spark).collect()}
    detail = defaultdict(list)
    for r in monitor.detail_lines(spark).collect():
        detail[r["batch_id"]].append((r["position"], r["line"]))
    totals = defaultdict(list)
    for r in monitor.totals_lines(spark).collect():
        totals[r["batch_id"]].append((r["position"], r["line"]))
    rows = {(r["batch_id"], r["call_type"]): (r["n_calls"], r["total_calls"]) for r in monitor.batch_rows(spark).collect()}
    counts = {r["batch_id"]: r["n_types"] for r in monitor.type_counts(spark).collect()}
    alerts = {r["call_type"]: (r["first_batch_id"], r["n_calls_first"]) for r in monitor.new_types(spark).collect()}
    return groups, {k: [x for _, x in sorted(v)] for k, v in detail.items()}, \
        {k: [x for _, x in sorted(v)] for k, v in totals.items()}, rows, counts, alerts


def _expected(batches, by_frequency=False):
    groups, detail, totals_lines, rows, counts, alerts = {}, {}, {}, {}, {}, {}
    running = Counter()
    for b, calls in enumerate(batches):
        per_type = defaultdict(list)
        for c in calls:
            per_type[c[1]].append(c)
        for t, cs in per_type.items():
            groups[(b, t)] = sorted(cs, key=lambda c: tuple(c[i].encode("utf-8") for i in (2, 6, 0, 3, 4, 5)))
            if t not in running:
                alerts[t] = (b, len(cs))
            running[t] += len(cs)
            rows[(b, t)] = (len(cs), running[t])
        if calls:
            detail[b] = brute.detail_lines(calls)
        if running:
            totals_lines[b] = brute.total_lines(dict(running), by_frequency)
        counts[b] = len(running)
    return groups, detail, totals_lines, rows, counts, alerts


def test_files_of_equal_time_keep_path_order_over_a_restart(spark, scratch):
    """One file per micro-batch; the run fails before the third and goes on afterwards."""
    root, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    os.makedirs(f"{root}/archive")
    names = ["archive/z.csv.gz", "archive/b/2.csv.gz", "archive/a/9.csv.gz", "archive/c/d/0.csv.gz", "archive/b/1 +%25é.csv.gz"]
    replay = jobs.ReplayLines(os.path.join(scratch, "lines"), HEADER)

    def failing(lines, epoch):
        if epoch == 2:
            raise RuntimeError("stopped for the test")
        replay.process_batch(lines, epoch)

    def stream():
        return archive_stream(spark, f"{root}/archive", root)

    jobs.run_to_end(replay.start(stream(), ckpt))  # an empty folder is no error
    _write_archive(root, [(name, 5_000, [HEADER, name]) for name in names])
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.run_to_end(jobs._start(stream(), failing, ckpt, None))
    jobs.run_to_end(replay.start(stream(), ckpt))
    got = {(r["batch_id"], r["file_name"], r["value"]) for r in replay.read(spark).collect()}
    assert got == {(k, name, name) for k, name in enumerate(sorted(names))}


def test_incremental_ingest_reads_every_file_or_fails(spark, scratch):
    """A plain text file, and one ten folders deep, are read as the batch job reads them."""
    from callwatch.plans.archive_files import incremental_ingest, ingest_archive

    folder, deep = f"{scratch}/in/archive", f"{scratch}/in/archive" + "/x" * 10
    os.makedirs(deep)
    for k, path in enumerate((f"{folder}/plain.csv", f"{deep}/a file.csv")):
        with open(path, "w", encoding="utf-8") as out:
            out.write(f"{HEADER}\np{k},Aid,t,,,,I{k}\n")
    streamed = incremental_ingest(spark, folder, f"{scratch}/in", HEADER, f"{scratch}/out", f"{scratch}/checkpoint").read_calls(spark)
    whole = ingest_archive(spark, folder, f"{scratch}/in", HEADER, f"{scratch}/whole").calls
    assert {(r.file_name, r.incident_id) for r in streamed.collect()} == {(r.file_name, r.incident_id) for r in whole.collect()}
    assert streamed.count() == 2
    open(f"{folder}/noname", "w", encoding="utf-8").close()
    with pytest.raises(ValueError, match="noname"):
        archive_stream(spark, folder, f"{scratch}/in")


def test_replay_lines_and_incremental_ingest(spark, scratch, small_dir):
    files = sorted(_sample_archive_files(small_dir, 4) + MADE_UP_FILES, key=lambda f: (f[1], f[0]))
    root = os.path.join(scratch, "in")
    _write_archive(root, files)
    replay = jobs.ReplayLines(os.path.join(scratch, "lines"), HEADER)
    jobs.run_to_end(replay.start(archive_stream(spark, f"{root}/archive", root, files_per_batch=2),
                                 os.path.join(scratch, "lc")))
    got = Counter((r["batch_id"], r["file_name"], r["value"]) for r in replay.read(spark).collect())
    want = Counter((b, name, line) for b, (name, _, lines) in enumerate(files) for line in lines if line != HEADER)
    assert got == want

    from callwatch.plans.archive_files import incremental_ingest

    inc = os.path.join(scratch, "inc")
    out, ckpt = os.path.join(scratch, "io"), os.path.join(scratch, "ic")
    for part in (files[:3], files[3:5], files[5:], []):
        _write_archive(inc, part)
        job = incremental_ingest(spark, f"{inc}/archive", inc, HEADER, out, ckpt, files_per_batch=2)
    calls = Counter(tuple(r) for r in job.read_calls(spark).select("file_name", *brute.FIELDS).collect())
    bad = Counter(tuple(r) for r in job.read_quarantine(spark).select("file_name", "raw_line").collect())
    want_calls, want_bad = Counter(), Counter()
    for name, _, lines in files:
        for line in lines:
            if line == HEADER:
                continue
            f = brute.split_line(line)
            if f is None:
                want_bad[(name, line)] += 1
            else:
                want_calls[(name, *f)] += 1
    assert calls == want_calls
    assert bad == want_bad


def _write_topic(small_dir, folder, chunks, n_chunks=4):
    records = pd.read_parquet(f"{small_dir}/topic_records.parquet")
    span = int(records.offset.max()) // n_chunks + 1
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us")), ("timestamp_type", pa.int32()),
                        ("key", pa.binary()), ("value", pa.binary())])
    for c in chunks:
        part = records[(records.offset // span) == c].sort_values(["offset", "partition"])
        path = os.path.join(folder, f"r{c}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)
        os.utime(path, (1000 + c, 1000 + c))
    return records


def _topic_model(records):
    values = [None if v is None else bytes(v).decode("utf-8", errors="replace") for v in records.value]
    return brute.clean_frequency(values), values


def _jobs_of(spark, name, run):
    """The number of Spark jobs that ``run`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _lines_of_a_file(spark):
    # Made-up lines of one archive file: its header, two calls and a malformed line.
    rows = [("a.csv", datetime(2024, 1, 1), k + 1, line) for k, line in enumerate([HEADER, "x,Fire,t,1,2,,I1", "1,2,3,4,5,6,7,8", "y,Aid,t,,,,I2"])]
    return spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no int, value string").localCheckpoint()


def test_a_replayed_file_takes_one_job(spark, scratch):
    lines, replay = _lines_of_a_file(spark), jobs.ReplayLines(os.path.join(scratch, "lines"), HEADER)
    assert _jobs_of(spark, "replayed file", lambda: replay.process_batch(lines, 0)) == 1
    assert replay.read(spark).count() == 3


def test_calls_and_malformed_lines_take_one_job(spark, scratch):
    lines, job = _lines_of_a_file(spark), jobs.CallIngest(os.path.join(scratch, "ingest"), keep=("file_name",), header=HEADER)
    job.process_batch(lines.limit(0), 0)
    assert (job.read_calls(spark).count(), job.read_quarantine(spark).count()) == (0, 0)
    assert _jobs_of(spark, "ingested file", lambda: job.process_batch(lines, 1)) == 1
    assert (job.read_calls(spark).count(), job.read_quarantine(spark).count()) == (2, 1)


def test_a_large_folder_is_listed_in_few_tasks(spark, scratch):
    root, tracker = os.path.join(scratch, "in"), spark.sparkContext.statusTracker()
    _write_archive(root, [(f"archive/{k}.csv.gz", 1_000 + k, [HEADER]) for k in range(90)])
    assert _jobs_of(spark, "listing", lambda: archive_stream(spark, f"{root}/archive", root)) > 0
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 2 * spark.sparkContext.defaultParallelism
