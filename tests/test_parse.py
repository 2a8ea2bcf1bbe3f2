"""Strict and lenient grammars on hand-built lines, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logscope.operators import parse

T = "[02/Feb/2025:15:19:50 +0000]"
UTC_1519 = dt.datetime(2025, 2, 2, 15, 19, 50)

# Lines made up for the test; each pairs a line with
# (strictly valid?, lenient code, counted as a timed 404/500 event?).
EDGE_CASES = [
    (f'10.0.0.1 - alice {T} "GET /a?id=1 HTTP/1.1" 200 12', True, "200", False),
    (f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 404 -', True, "404", True),
    (f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 404 12 "-" "agent/1.0"', False, "404", True),
    (f'10.0.0.1 - - {T} "get /a HTTP/1.1" 500 12', False, "500", True),
    (f'10.0.0.1 - - {T} "GET /a b HTTP/1.1" 404 12', False, "404", True),
    ('10.0.0.1 - - [bad] "GET /a HTTP/1.1" 404 12', True, "404", False),
    (f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 4040 12', False, "404", True),
    (f'2001:db8::1 - - {T} "GET /a HTTP/1.1" 418 0', True, "418", False),
    ('10.0.0.1 - - [02/Feb/2025:10:19:50 -0500] "GET /a HTTP/1.1" 500 12', True, "500", True),
    (f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 200 12 ', False, "200", False),
    (f'10.0.0.1 - - {T} "-" 404 0', False, "404", True),
    ("junk", False, "", False),
    ("", False, "", False),
    (f'10.0.0.1 - - {T} "GET /a HTTP/1.1" ٤٠٤ 12', False, "", False),
    # A no-break space is not ASCII white space, so it belongs to the address.
    (f'10.0.0.1\u00a0x - - {T} "GET /a HTTP/1.1" 200 1', True, "200", False),
    (f'10.0.0.1 x - - {T} "GET /a HTTP/1.1" 200 1', False, "200", False),
    (f'10.0.0.1\t- - {T} "GET /a HTTP/1.1" 200 1', False, "200", False),
    (f'10.0.0.1 - - {T} "GET /a HTTP/1.1" 200 1\n', False, "200", False),
]


@pytest.fixture()
def edge_lines(spark):
    rows = [(i, line) for i, (line, *_rest) in enumerate(EDGE_CASES)]
    return spark.createDataFrame(rows, "line_no long, value string")


def test_strict_validity_of_edge_cases(edge_lines):
    valid = {r.line_no for r in parse.valid_lines(edge_lines).collect()}
    expected = {i for i, (_l, ok, _c, _e) in enumerate(EDGE_CASES) if ok}
    assert valid == expected
    rejected = {r.line_no for r in parse.malformed_lines(edge_lines).collect()}
    assert rejected == set(range(len(EDGE_CASES))) - expected


def test_parse_clf_fields(edge_lines):
    rows = {r.line_no: r for r in parse.parse_clf(edge_lines, keep=("line_no",)).collect()}
    first = rows[0]
    assert (first.ip, first.logname, first.user, first.method, first.url, first.protocol) == (
        "10.0.0.1", "-", "alice", "GET", "/a?id=1", "HTTP/1.1")
    assert first.timestamp == T and first.code == 200 and first.size == 12
    assert first.event_time == UTC_1519
    assert rows[1].size is None
    assert rows[5].timestamp == "[bad]" and rows[5].event_time is None
    assert rows[7].ip == "2001:db8::1" and rows[7].code == 418
    assert rows[8].event_time == UTC_1519


def test_lenient_codes_and_error_events(edge_lines):
    events = {r.line_no: r for r in parse.status_events(edge_lines, keep=("line_no",)).collect()}
    assert [events[i].code for i in range(len(EDGE_CASES))] == [c for _l, _v, c, _e in EDGE_CASES]
    timed_errors = {
        r.line_no for r in parse.error_events(edge_lines, keep=("line_no",)).collect() if r.event_time is not None
    }
    assert timed_errors == {i for i, (_l, _v, _c, e) in enumerate(EDGE_CASES) if e}


def test_grammar_mismatches(edge_lines):
    got = {(r.line_no, r.strict_code, r.lenient_code) for r in
           parse.grammar_mismatches(edge_lines, keep=("line_no",)).collect()}
    want = set()
    for i, (_l, ok, code, _e) in enumerate(EDGE_CASES):
        strict = None
        if ok:
            strict = _l.rsplit(" ", 2)[1]
        if (strict or "") != code:
            want.add((i, strict, code))
    assert got == want


def test_event_time_shapes(spark):
    shapes = {
        "02/Feb/2025:15:19:50 +0000": UTC_1519,
        "02/Feb/2025:21:19:50 +0600": UTC_1519,
        "02/Feb/2025:20:49:50 +0530": UTC_1519,
        "2/Feb/2025:15:19:50 +0000": None,
        "02/Fév/2025:15:19:50 +0000": None,
        "02/Feb/2025:15:19:50": None,
        "2025-02-02T15:19:50Z": None,
        "31/Feb/2025:15:19:50 +0000": None,
        "": None,
    }
    from logscope.functions.grammar import clf_event_time

    df = spark.createDataFrame([(k,) for k in shapes], "t string")
    got = {r.t: r.ts for r in df.select("t", clf_event_time("t").alias("ts")).collect()}
    assert got == shapes


def test_second_of_day_and_timestamp_check(spark):
    # Made-up lines: one well-shaped time, a negative offset, a French month, no offset.
    lines = [
        (1, f'a - - {T} "GET / HTTP/1.1" 200 1'),
        (2, 'a - - [02/Feb/2025:01:02:03 -0500] "GET / HTTP/1.1" 200 1'),
        (3, 'a - - [02/Fév/2025:01:02:03 +0000] "GET / HTTP/1.1" 200 1'),
        (4, 'a - - [02/Feb/2025:01:02:03] "GET / HTTP/1.1" 200 1'),
    ]
    df = spark.createDataFrame(lines, "line_no long, value string")
    seconds = {r.line_no: r.second_of_day for r in parse.second_of_day(df, keep=("line_no",)).collect()}
    assert seconds == {1: 15 * 3600 + 19 * 60 + 50, 2: 3723, 3: None, 4: None}
    bad = {r.line_no for r in parse.misshapen_timestamps(df).collect()}
    assert bad == {3, 4}
    with pytest.raises(Exception, match="misshapen timestamp in line"):
        parse.misshapen_timestamps(df.withColumn("file_name", F.lit("f")), strict=True).collect()


def test_raw_bytes_and_wrong_time_shapes(spark):
    line = b'10.0.0.%d - - [%s +0000] "GET /caf%s HTTP/1.1" 200 5'
    times = [b"02/Feb/2025:10:00:00", b"02/feb/2025:10:00:00", b"02/FEB/2025:10:00:00", b"02/Feb/+12025:10:00:00"]
    rows = [(bytearray(b"\xff\xfe junk"),), *((bytearray(line % (i, t, b"\xe9")),) for i, t in enumerate(times))]
    lines = spark.createDataFrame(rows, "raw binary").selectExpr("cast(raw as string) as value")
    found = {r.ip: r.event_time for r in parse.parse_clf(lines).collect()}
    assert set(found) == {f"10.0.0.{i}" for i in range(4)}
    assert [ip for ip, time in found.items() if time] == ["10.0.0.0"]
    assert bytes(parse.malformed_lines(lines).selectExpr("cast(value as binary) v").first().v) == b"\xff\xfe junk"


def test_strict_timestamps_fail_whatever_is_selected(spark):
    lines = spark.createDataFrame([("a.log", 7, "no time")], "file_name string, line_no long, value string")
    with pytest.raises(Exception, match="a.log:7"):
        parse.misshapen_timestamps(lines, strict=True).count()
