"""Edge cases of the column expressions, on small made-up lines."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from callwatch.functions.cleaning import clean_type, is_fire_type
from callwatch.functions.formatting import format_coordinate
from callwatch.functions.text import decode_utf8, fold_type, is_blank, is_valid_utf8
from callwatch.operators.ingest import parse_calls

# Made-up line shapes and the fields they split into (None: malformed).
LINE_SHAPES = [
    ('a,b,c,1,2,"(1, 2)",g', ["a", "b", "c", "1", "2", "(1, 2)", "g"]),
    ('a,"x, y",c', ["a", '"x, y"', "c", "", "", "", ""]),
    ('a,"p ""q"" r",c', ["a", '"p ""q"" r"', "c", "", "", "", ""]),
    ('a,b"x,c,d', ['a,b"x', "c", "d", "", "", "", ""]),
    (" a , b ", [" a ", " b ", "", "", "", "", ""]),
    (",b", ["", "b", "", "", "", "", ""]),
    ("", ["", "", "", "", "", "", ""]),
    (",,,", ["", "", "", "", "", "", ""]),
    ("a,b,c,d,e,f,g,,,", ["a", "b", "c", "d", "e", "f", "g"]),
    ("a,b,c,d,e,f,g,h", None),
    ("a,b,c,d,e,f,g, ", None),
    ("a,b,c,d,e,f,g,,h", None),
    ("a,b\r,c,d,e,f,g\r", ["a", "b\r", "c", "d", "e", "f", "g\r"]),
    ('x,"Medic, Request - Priority 2",t,1,2,"(1, 2)",F1\n,y', None),
    (None, None),
]


def test_line_shapes_split_as_expected(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINE_SHAPES)], "i int, value string")
    rows = {r["i"]: r for r in parse_calls(df, keep=("i",)).collect()}
    for i, (line, expected) in enumerate(LINE_SHAPES):
        row = rows[i]
        assert brute.split_line(line) == expected, line
        if expected is None:
            assert row["is_malformed"] is True
            assert all(row[f] is None for f in brute.FIELDS)
        else:
            assert row["is_malformed"] is False
            assert [row[f] for f in brute.FIELDS] == expected, line
        assert row["raw_line"] == line


def test_long_quoted_line_stays_linear(spark):
    line = "a," + '"' + ",".join(["x"] * 20000) + '"' + ",c"
    df = spark.createDataFrame([(line,)], "value string")
    row = parse_calls(df).collect()[0]
    assert row["is_malformed"] is False
    assert row["call_type"].startswith('"x,x')
    assert row["date_time"] == "c"


# Made-up call types: raw, cleaned, fire call.
TYPE_CASES = [
    ("Auto Fire Alarm", "Auto Fire Alarm", True),
    ("Brush FIRE", "Brush FIRE", True),
    ("Rescue - Fire", "Rescue  Fire", True),
    ("Fire/Smoke", "Fire/Smoke", True),
    ("Fi-re", "Fire", True),
    ("Fire-Alarm", "FireAlarm", False),
    ("Fire_Alarm", "Fire_Alarm", False),
    ("Firework", "Firework", False),
    ("Bonfire", "Bonfire", False),
    ("Fireé", "Fireé", False),
    ("éFire", "éFire", False),
    ("Fire٣", "Fire٣", False),
    ("Car\nFire", "Car\nFire", False),
    ("Fire ", "Fire ", False),
    ("Fire Watch", "Fire Watch", True),
    ("FİRE", "FİRE", False),
    ('"Medic Response, 7 per Rule"', "Medic Response 7 per Rule", False),
    ("Medic Response- 7 per Rule", "Medic Response 7 per Rule", False),
    ("Aid|Response", "AidResponse", False),
    ("Rescue – Fire", "Rescue – Fire", True),
    ("", "", False),
]


def test_cleaning_and_fire_test(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _, _) in enumerate(TYPE_CASES)], "i int, t string")
    out = df.select("i", clean_type(F.col("t")).alias("c"))
    out = out.select("i", "c", is_fire_type(F.col("c")).alias("fire"), clean_type(F.col("c")).alias("cc"))
    rows = {r["i"]: r for r in out.collect()}
    for i, (raw, cleaned, fire) in enumerate(TYPE_CASES):
        assert brute.clean(raw) == cleaned
        assert brute.is_fire(cleaned) == fire, raw
        assert rows[i]["c"] == cleaned, raw
        assert rows[i]["cc"] == cleaned, raw
        assert rows[i]["fire"] == fire, raw


# Made-up coordinate texts and how the detail report prints them.
COORDINATES = [
    (" 47.6 ", "47.6000"),
    ("47.53125", "47.5313"),
    ("-47.53125", "-47.5313"),
    ("-122.30005", "-122.3000"),
    ("-95.9689", "-95.9689"),
    ("41.4400022", "41.4400"),
    ("", "0.0000"),
    (" ", None),
    ("\t", None),
    ("abc", None),
    ("N/A", None),
    ("1.5f", None),
    ("NaN", None),
    ("0x10", None),
    ("1e2", "100.0000"),
    ("-0.00001", "-0.0000"),
    (" 47.6", None),
    ("47,6", None),
]


@pytest.mark.parametrize("text,printed", COORDINATES)
def test_brute_coordinate_model(text, printed):
    assert brute.print_coordinate(text) == printed


def test_coordinates_print_like_the_report(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(COORDINATES)], "i int, t string")
    rows = {r["i"]: r["p"] for r in df.select("i", format_coordinate(F.col("t")).alias("p")).collect()}
    for i, (text, printed) in enumerate(COORDINATES):
        assert rows[i] == printed, text


# Made-up message values, some of them deliberately not valid UTF-8.
BYTE_VALUES = [
    b"plain,text",
    "Café ☃ \U0001F525".encode("utf-8"),
    b"bad \xff byte",
    b"truncated \xe2\x82",
    b"overlong \xc0\xaf",
    b"surrogate \xed\xa0\x80",
    b"stray \x80\x80 cont",
    b"too big \xf4\x90\x80\x80",
    b"line\r\nfeed\r",
    b"",
    None,
]


def test_decoding_replaces_each_maximal_bad_sequence(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(BYTE_VALUES)], "i int, v binary")
    out = df.select("i", decode_utf8(F.col("v")).alias("t"), is_valid_utf8(F.col("v")).alias("ok")).collect()
    rows = {r["i"]: r for r in out}
    for i, v in enumerate(BYTE_VALUES):
        if v is None:
            assert rows[i]["t"] is None
            continue
        assert rows[i]["t"] == v.decode("utf-8", errors="replace"), v
        try:
            v.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert rows[i]["ok"] == valid, v


def test_blank_and_folding(spark):
    cases = [("", False, ""), (" ", True, ""), ("\t ", True, ""),
             (" Medical  Assist ", False, "medical assist"), ("A  B", False, "a b")]
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "i int, t string")
    rows = {r["i"]: r for r in df.select("i", is_blank(F.col("t")).alias("b"), fold_type(F.col("t")).alias("f")).collect()}
    for i, (_, blank, folded) in enumerate(cases):
        assert rows[i]["b"] == blank
        assert rows[i]["f"] == folded
