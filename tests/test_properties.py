"""Property tests: random lines from a small alphabet against the plain-Python model."""

from __future__ import annotations

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callwatch.functions.cleaning import clean_type, is_fire_type
from callwatch.operators.ingest import parse_calls, parse_rejected_lines, parse_valid_calls

# Characters that matter to the split, the cleaning and the fire test.
ALPHABET = list('ab ,"-|Fire_\r\n é')

lines_strategy = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=300)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=lines_strategy)
def test_parse_properties(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    parsed = {r["i"]: r for r in parse_calls(df, keep=("i",)).collect()}
    valid = {r["i"]: r for r in parse_valid_calls(df, keep=("i",)).collect()}
    rejected = {r["i"] for r in parse_rejected_lines(df, keep=("i",)).collect()}
    assert len(valid) + len(rejected) == len(lines)
    for i, line in enumerate(lines):
        fields = brute.split_line(line)
        if fields is None:
            assert parsed[i]["is_malformed"] and i in rejected and i not in valid
        else:
            assert [parsed[i][f] for f in brute.FIELDS] == fields
            assert [valid[i][f] for f in brute.FIELDS] == fields


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(types=st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=1, max_size=300))
def test_cleaning_is_idempotent_and_fire_matches(spark, types):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(types)], "i int, t string")
    once = df.select("i", clean_type(F.col("t")).alias("c"))
    rows = once.select("i", "c", clean_type(F.col("c")).alias("cc"), is_fire_type(F.col("c")).alias("fire")).collect()
    for r in rows:
        assert r["c"] == brute.clean(types[r["i"]])
        assert r["cc"] == r["c"]
        assert not any(ch in r["c"] for ch in '"-|,')
        assert r["fire"] == brute.is_fire(r["c"])
