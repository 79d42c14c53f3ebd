"""Batch jobs over stored tables against the plain-Python model, on the small and odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
import pandas as pd
import pytest

from callwatch.plans import archive, feed, topic


@pytest.fixture(scope="module", params=["small", "odd"])
def table_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _table(table_dir, name):
    return pd.read_parquet(f"{table_dir}/{name}.parquet")


def _header(table_dir, monitor="archive_batch"):
    s = _table(table_dir, "monitor_settings")
    value = s.loc[s.monitor_name == monitor, "header_line"].iloc[0]
    return None if pd.isna(value) else value


def _kept(table_dir):
    lines = _table(table_dir, "call_lines")
    h = _header(table_dir)
    return lines[lines.value != h] if h is not None else lines


def _valid_cleaned(table_dir):
    out = []
    for r in _kept(table_dir).itertuples():
        f = brute.split_line(r.value)
        if f is not None:
            f[1] = brute.clean(f[1])
            out.append((r.file_name, r.line_no, r.file_time, f))
    return out


def test_drop_header_and_count(spark, table_dir):
    kept = _kept(table_dir)
    got = archive.lines_without_header(spark, table_dir).toPandas()
    assert len(got) == len(kept)
    assert Counter(got.value) == Counter(kept.value)
    assert archive.line_count(spark, table_dir).collect()[0]["n_lines"] == len(kept)


def test_parse_matches_model(spark, table_dir):
    kept = _kept(table_dir)
    expected = {(r.file_name, r.line_no, r.value): brute.split_line(r.value) for r in kept.itertuples()}
    got = archive.call_table(spark, table_dir).toPandas()
    assert len(got) == len(kept)
    for r in got.itertuples():
        fields = expected[(r.file_name, r.line_no, r.raw_line)]
        if fields is None:
            assert r.is_malformed
        else:
            assert not r.is_malformed
            assert [getattr(r, f) for f in brute.FIELDS] == fields
    bad = archive.bad_lines(spark, table_dir).count()
    assert bad == sum(v is None for v in expected.values())


def test_frequencies(spark, table_dir):
    values = list(_kept(table_dir).value)
    raw = {r["call_type"]: r["n_calls"] for r in archive.raw_frequency(spark, table_dir).collect()}
    assert raw == dict(brute.raw_frequency(values))
    clean = {r["call_type"]: r["n_calls"] for r in archive.cleaned_frequency(spark, table_dir).collect()}
    assert clean == dict(brute.clean_frequency(values))
    fire = {r["call_type"]: r["n_calls"] for r in archive.fire_frequency(spark, table_dir).collect()}
    assert fire == {t: n for t, n in brute.clean_frequency(values).items() if brute.is_fire(t)}
    card = archive.cardinality_before_after_cleaning(spark, table_dir).collect()[0]
    assert (card["n_raw_types"], card["n_clean_types"]) == (len(raw), len(clean))


def test_orderings(spark, table_dir):
    clean = brute.clean_frequency(list(_kept(table_dir).value))
    by_freq = [(r["position"], r["call_type"], r["n_calls"])
               for r in archive.ranked_by_frequency(spark, table_dir).orderBy("position").collect()]
    expected = sorted(clean.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert by_freq == [(i + 1, t, n) for i, (t, n) in enumerate(expected)]
    by_type = [(r["position"], r["call_type"]) for r in archive.ranked_by_type(spark, table_dir).orderBy("position").collect()]
    assert by_type == [(i + 1, t) for i, t in enumerate(sorted(clean, key=lambda t: t.encode("utf-8")))]


def test_cleaned_and_fire_calls(spark, table_dir):
    model = _valid_cleaned(table_dir)
    got = archive.calls_with_clean_types(spark, table_dir).toPandas()
    assert Counter((r.file_name, r.line_no, r.call_type) for r in got.itertuples()) == Counter(
        (f, n, c[1]) for f, n, _, c in model)
    fire = archive.fire_calls(spark, table_dir).count()
    assert fire == sum(brute.is_fire(c[1]) for *_, c in model)


def test_coordinates(spark, table_dir):
    model = {(f, n): (brute.print_coordinate(c[4]), brute.print_coordinate(c[3])) for f, n, _, c in _valid_cleaned(table_dir)}
    got = archive.printed_coordinates(spark, table_dir).collect()
    assert len(got) == len(model)
    for r in got:
        assert (r["lon_printed"], r["lat_printed"]) == model[(r["file_name"], r["line_no"])]


def test_quality_checks(spark, table_dir):
    model = _valid_cleaned(table_dir)
    incidents = defaultdict(list)
    for f, _, _, c in model:
        if c[6] != "":
            incidents[c[6]].append((c[1], f))
    expected = {k: (len(v), len({t for t, _ in v}), len({f for _, f in v})) for k, v in incidents.items() if len(v) >= 2}
    got = {r["incident_id"]: (r["n_calls"], r["n_types"], r["n_files"])
           for r in archive.incidents_on_several_calls(spark, table_dir).collect()}
    assert got == expected

    kept = _kept(table_dir)
    copies = kept.groupby("value").agg(n=("value", "size"), f=("file_name", "nunique"))
    copies = copies[copies.n >= 2]
    got = {r["value"]: (r["n_copies"], r["n_files"]) for r in archive.repeated_line_texts(spark, table_dir).collect()}
    assert got == {v: (int(r.n), int(r.f)) for v, r in copies.iterrows()}

    profile = {r["field"]: (r["n_calls"], r["n_empty"], r["n_blank"]) for r in archive.fill_profile(spark, table_dir).collect()}
    for i, name in enumerate(brute.FIELDS):
        empty = sum(c[i] == "" for *_, c in model)
        blank = sum(c[i] != "" and c[i].strip(" \t\u00a0") == "" for *_, c in model)
        raw_i = i
        if name == "call_type":
            # the profile is over uncleaned types
            lines = [brute.split_line(v) for v in kept.value]
            empty = sum(f is not None and f[raw_i] == "" for f in lines)
            blank = sum(f is not None and f[raw_i] != "" and f[raw_i].strip(" \t\u00a0") == "" for f in lines)
        assert profile[name] == (len(model), empty, blank), name


def test_file_summaries(spark, table_dir):
    lines = _table(table_dir, "call_lines")
    h = _header(table_dir)
    got = {r["file_name"]: r for r in archive.per_file_summary(spark, table_dir).collect()}
    for name, grp in lines.groupby("file_name"):
        hdr = (grp.value == h).sum()
        parsed = [brute.split_line(v) for v in grp.value[grp.value != h]]
        r = got[name]
        assert r["n_lines"] == len(grp)
        assert r["n_header"] == hdr
        assert r["n_calls"] == sum(p is not None for p in parsed)
        assert r["n_rejected"] == sum(p is None for p in parsed)
        assert r["starts_with_header"] == bool(((grp.line_no == 1) & (grp.value == h)).any())
    anomalies = {r["file_name"]: (r["first_line"], r["extra_headers"]) for r in archive.header_anomalies(spark, table_dir).collect()}
    for name, grp in lines.groupby("file_name"):
        first = grp.loc[grp.line_no == 1, "value"]
        extra = int(((grp.line_no > 1) & (grp.value == h)).sum())
        starts = len(first) > 0 and first.iloc[0] == h
        if not starts or extra:
            assert anomalies[name] == (first.iloc[0] if len(first) else None, extra)
        else:
            assert name not in anomalies


def test_grouped_calls_are_sorted_and_complete(spark, table_dir):
    model = defaultdict(list)
    for f, _, _, c in _valid_cleaned(table_dir):
        model[(f, c[1])].append(c)
    got = archive.calls_by_file_and_type(spark, table_dir).collect()
    assert len(got) == len(model)
    for r in got:
        calls = [[x[f] for f in brute.FIELDS] for x in r["calls"]]
        expected = sorted(model[(r["file_name"], r["call_type"])],
                          key=lambda c: tuple(c[i].encode("utf-8") for i in (2, 6, 0, 3, 4, 5)))
        assert r["n_calls"] == len(calls) == len(expected)
        assert calls == expected


def test_sql_view(spark, table_dir):
    got = archive.call_types_by_sql(spark, table_dir)
    assert got.count() == len(_kept(table_dir))
    assert spark.table("callData").columns == [*brute.FIELDS, "raw_line", "is_malformed"]


def test_sketches_within_bounds(spark, table_dir):
    model = _valid_cleaned(table_dir)
    n_types = len({c[1] for *_, c in model})
    est = archive.approx_type_count(spark, table_dir).collect()[0]["n_types_est"]
    assert abs(est - n_types) <= 0.05 * n_types
    per_type = defaultdict(set)
    for *_, c in model:
        per_type[c[1]].add(c[6]) if c[6] != "" else per_type[c[1]]
    got = {r["call_type"]: r["n_incidents_est"] for r in archive.approx_incidents_by_type(spark, table_dir).collect()}
    assert set(got) == set(per_type)
    for t, ids in per_type.items():
        assert abs(got[t] - len(ids)) <= 0.05 * len(ids), t


def _source_lines(table_dir):
    kept = list(_kept(table_dir).value)
    feed_values = list(_table(table_dir, "feed_lines").value)
    topic_values = [None if v is None else bytes(v).decode("utf-8", errors="replace")
                    for v in _table(table_dir, "topic_records").value]
    return {"archive": kept, "feed": feed_values, "topic": topic_values}


def test_topic_checks(spark, table_dir):
    msgs = _table(table_dir, "topic_records")
    texts = {(r["partition"], r["offset"]): r["value_text"] for r in topic.message_texts(spark, table_dir).collect()}
    assert len(texts) == len(msgs)
    first_seen, retries, bad = {}, {}, {}
    for r in msgs.sort_values(["partition", "offset"]).itertuples():
        v = None if r.value is None else bytes(r.value)
        k = None if r.key is None else bytes(r.key)
        assert texts[(r.partition, r.offset)] == (None if v is None else v.decode("utf-8", errors="replace"))
        same = (r.partition, k, v)
        if same in first_seen and first_seen[same] < r.offset:
            retries[(r.partition, r.offset)] = first_seen[same]
        first_seen.setdefault(same, r.offset)
        if v is not None:
            try:
                v.decode("utf-8")
            except UnicodeDecodeError:
                bad[(r.partition, r.offset)] = len(v)
    got = {(r["partition"], r["offset"]): r["first_offset"] for r in topic.retry_duplicates(spark, table_dir).collect()}
    assert got == retries
    got = {(r["partition"], r["offset"]): r["n_bytes"] for r in topic.undecodable_values(spark, table_dir).collect()}
    assert got == bad
    summary = {r["partition"]: r for r in topic.partition_summary(spark, table_dir).collect()}
    for p, grp in msgs.groupby("partition"):
        values = [None if v is None else bytes(v).decode("utf-8", errors="replace") for v in grp.value]
        parsed = [brute.split_line(v) for v in values]
        s = summary[p]
        assert s["n_messages"] == len(grp)
        assert s["n_null_values"] == sum(v is None for v in values)
        assert s["n_calls"] == sum(x is not None for x in parsed)
        assert s["n_malformed"] == sum(x is None for x in parsed)
        assert (s["min_offset"], s["max_offset"]) == (grp.offset.min(), grp.offset.max())


def test_feed_batch_load(spark, table_dir):
    lines = _table(table_dir, "feed_lines")
    s = _table(table_dir, "monitor_settings")
    interval = int(s.loc[s.monitor_name == "feed_monitor", "batch_interval_ms"].iloc[0])
    micros = lines.recv_time.astype("datetime64[us]").astype("int64")
    starts = micros - micros % (interval * 1000)
    expected = defaultdict(lambda: [0, 0, 0])
    for start, v in zip(starts, lines.value):
        e = expected[int(start)]
        e[0] += 1
        e[1 if brute.split_line(v) is not None else 2] += 1
    got = {}
    for r in feed.batch_load(spark, table_dir).collect():
        key = int(pd.Timestamp(r["batch_start"]).value // 1000)
        got[key] = [r["n_lines"], r["n_calls"], r["n_rejected"]]
    assert got == dict(expected)


def test_monthly_frequency(spark, table_dir):
    expected = Counter()
    for _, _, ft, c in _valid_cleaned(table_dir):
        expected[(pd.Timestamp(ft).to_period("M").start_time.date(), c[1])] += 1
    got = {(r["month"], r["call_type"]): r["n_calls"] for r in archive.monthly_frequency(spark, table_dir).collect()}
    assert got == dict(expected)


def test_variant_map_and_spelling(spark, table_dir):
    raw = Counter()
    for v in _kept(table_dir).value:
        f = brute.split_line(v)
        if f is not None:
            raw[f[1]] += 1
    got = {r["raw_type"]: (r["clean_type"], r["n_calls"]) for r in archive.raw_to_clean_types(spark, table_dir).collect()}
    assert got == {t: (brute.clean(t), n) for t, n in raw.items()}
    clean = brute.clean_frequency(list(_kept(table_dir).value))
    folded = defaultdict(list)
    for t, n in clean.items():
        key = " ".join(x for x in t.replace("\t", " ").replace("\u00a0", " ").split(" ") if x).lower()
        folded[key].append(n)
    expected = {k: (len(v), sum(v)) for k, v in folded.items() if len(v) >= 2}
    got = {r["folded_type"]: (r["n_variants"], r["n_calls"]) for r in archive.spelling_variants(spark, table_dir).collect()}
    assert got == expected
