"""Connector options of the live sources (no broker or feed server is started)."""

from __future__ import annotations

import pytest
from callwatch.sources.topic import kafka_options


def test_kafka_options_subscribe_and_start_latest():
    options = kafka_options("bus-1:9092", "dispatch.calls.v1")
    assert options == {
        "kafka.bootstrap.servers": "bus-1:9092",
        "subscribe": "dispatch.calls.v1",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
    }
    assert kafka_options("b:1", "t", max_offsets_per_trigger=5000)["maxOffsetsPerTrigger"] == "5000"


def test_archive_reader_keeps_every_line(spark, scratch):
    import gzip
    import os

    from callwatch.sources.archive import read_archive_lines

    # Made-up export files: a byte-order mark, a carriage return, a blank line, no final
    # line feed, an empty file and a plain text file next to the gzip ones.
    files = {
        "archive/a/one.csv.gz": ("\ufeffH,x\nl2\r\n\nl4\n", True),
        "archive/a/two.csv.gz": ("no final line feed", True),
        "archive/b/empty.csv.gz": ("", True),
        "archive/b/plain.csv": ("p1\np2\n", False),
    }
    for name, (text, zipped) in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = text.encode("utf-8")
        with (gzip.open(path, "wb") if zipped else open(path, "wb")) as out:
            out.write(data)
    got = sorted((r["file_name"], r["line_no"], r["value"])
                 for r in read_archive_lines(spark, os.path.join(scratch, "archive"), scratch).collect())
    assert got == [
        ("archive/a/one.csv.gz", 1, "\ufeffH,x"),
        ("archive/a/one.csv.gz", 2, "l2\r"),
        ("archive/a/one.csv.gz", 3, ""),
        ("archive/a/one.csv.gz", 4, "l4"),
        ("archive/a/two.csv.gz", 1, "no final line feed"),
        ("archive/b/plain.csv", 1, "p1"),
        ("archive/b/plain.csv", 2, "p2"),
    ]
    glob_rows = read_archive_lines(spark, os.path.join(scratch, "archive/a/*.csv.gz"), scratch).count()
    assert glob_rows == 5


def test_file_names_keep_special_characters(spark, scratch):
    from pathlib import Path

    from callwatch.sources.archive import read_archive_lines

    names = {"a b.csv", "half 50%.csv", "x+y.csv", "été.csv", "sub dir/c%20d.csv"}
    for name in names:
        path = Path(scratch, name)
        path.parent.mkdir(exist_ok=True)
        path.write_text("line\n", encoding="utf-8")
    assert {r.file_name for r in read_archive_lines(spark, scratch, scratch).collect()} == names


def test_types_are_ranked_in_a_plain_session(small_dir):
    """A fresh process without Spark settings ranks types, as the README shows."""
    import os
    import subprocess
    import sys
    from pathlib import Path

    code = ("import sys\nfrom callwatch.session import build_session\nfrom callwatch.plans import archive\n"
            "print(archive.ranked_by_frequency(build_session(master='local[2]'), sys.argv[1]).count())")
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK_")}
    env["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parent.parent), env.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", code, small_dir], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and int(done.stdout) > 10, done.stderr[-2000:]
