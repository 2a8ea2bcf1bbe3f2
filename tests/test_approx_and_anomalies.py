"""Approximate top clients within their error bound; spike detection; lateness on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logscope.operators import counts, heavy_hitters, lateness
from logscope.operators.anomalies import error_baseline, error_spikes
from logscope.plans import batch
from logscope.sources.tables import read_access_log


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_top_ips_within_tolerance(spark, data_root, scale):
    log = read_access_log(spark, f"{data_root}/{scale}/access_log.parquet")
    exact = {r.ip: r["count"] for r in counts.count_valid_by(log, ["ip"]).collect()}
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c10 = ranked[min(9, len(ranked) - 1)]
    got = {r.ip: r["count"] for r in heavy_hitters.approx_top_ips(log).collect()}
    assert len(got) == min(10, len(exact))
    for ip, est in got.items():
        assert abs(est - exact[ip]) <= 0.001 * n
        assert exact[ip] > c10 - 0.002 * n
    for ip, c in exact.items():
        if c >= c10 + 0.002 * n:
            assert ip in got


def test_skewed_client_and_many_singletons(spark):
    # A made-up log: one client sends a third of all requests, the rest are one-offs.
    hot = '192.0.2.10 - - [08/Feb/2025:09:00:00 +0000] "GET /api/v2/health HTTP/1.1" 200 2'
    rows = [(hot,)] * 3000 + [(f'10.0.{i // 256}.{i % 256} - - [08/Feb/2025:09:00:00 +0000] "GET / HTTP/1.1" 200 1',)
                              for i in range(6000)]
    lines = spark.createDataFrame(rows, "value string").repartition(8)
    got = heavy_hitters.approx_top_ips(lines, k=3, max_items_tracked=64).collect()
    # Error bound of a 64-slot sketch: 3.5 * N / 64.
    assert got[0].ip == "192.0.2.10" and abs(got[0]["count"] - 3000) <= 3.5 * 9000 / 64


def test_flat_log_still_has_top_clients(spark):
    # Made-up clients, none of which stands out.
    lines = spark.range(60_000).select(F.concat(F.lit("client"), (F.col("id") % 20_000).cast("string")).alias("ip"))
    got = heavy_hitters.approx_top_values(lines, "ip", k=10, max_items_tracked=64).collect()
    assert len({r.ip for r in got}) == 10 and all(abs(r["count"] - 3) <= 3.5 * 60_000 / 64 for r in got)


def make_line(ts: dt.datetime, code: int) -> str:
    """A made-up request line at UTC time ``ts``."""
    return f'10.0.0.1 - - [{ts.strftime("%d/%b/%Y:%H:%M:%S")} +0000] "GET /a HTTP/1.1" {code} 1'


def minute_of(day: int, hour: int, minute: int, requests: int, errors: int, code: int = 404) -> list[tuple[str]]:
    """Made-up lines of one minute: ``errors`` of them with ``code``, the others fine."""
    start = dt.datetime(2025, 2, day, hour, minute)
    return [(make_line(start + dt.timedelta(seconds=i % 60), code if i < errors else 200),) for i in range(requests)]


def test_spikes_are_judged_by_rate(spark):
    history = [row for day in range(1, 6) for m in range(60) for row in minute_of(day, 9, m, 10, 1 if m % 2 else 0)]
    live = (
        minute_of(8, 9, 0, 10, 1) + minute_of(8, 9, 1, 300, 15) + minute_of(8, 9, 2, 1, 1)  # the usual rate, at any traffic
        + minute_of(8, 9, 3, 20, 20) + minute_of(8, 3, 4, 20, 20) + minute_of(8, 9, 5, 20, 9, 503)  # bursts
        + minute_of(8, 9, 6, 20, 1, 503) + [("junk",), (make_line(dt.datetime(2025, 2, 8), 404).replace("+0000", ""),)]
    )
    hist, live = (spark.createDataFrame(rows, "value string") for rows in (history, live))
    baseline = {(r.code, r.hour): r.baseline_rate for r in error_baseline(hist).collect()}
    assert len(baseline) == 72 and baseline["404", 9] == pytest.approx(0.05) and baseline["500", 9] == 0
    spikes = error_spikes(live, hist).collect()
    at = lambda h, m: dt.datetime(2025, 2, 8, h, m)
    assert {(r.start_time, r.code, r["count"], r.requests) for r in spikes} == {
        (at(9, 3), "404", 20, 20), (at(3, 4), "404", 20, 20), (at(9, 5), "503", 9, 20)
    }
    # Without a history even bursts have to be measured against something.
    assert len(error_spikes(live, hist.limit(0)).collect()) >= 3


def test_late_rows_match_a_sequential_scan(spark):
    # Made-up arrivals: event times jump ahead and back, several per arrival slice.
    start = dt.datetime(2025, 2, 8, 12, 0, 0)
    offsets = [0, 5, 90, 12, 30, 200, 100, 95, 260, 150, 150, 400, 330, 339, 341, 20, 500, 455]
    rows = []
    for seq, off in enumerate(offsets):
        rows.append((seq, start + dt.timedelta(seconds=seq), make_line(start + dt.timedelta(seconds=off), 500)))
    feed = spark.createDataFrame(rows, "seq long, received_at timestamp, value string")
    got = {r.seq: (r.window_start, r.watermark) for r in lateness.late_rows(feed, slices=4).collect()}
    want, seen = {}, None
    for seq, off in enumerate(offsets):
        t = start + dt.timedelta(seconds=off)
        window_start = t - dt.timedelta(seconds=t.second % 10)
        if seen is not None and window_start + dt.timedelta(seconds=10) <= seen - dt.timedelta(minutes=1):
            want[seq] = (window_start, seen - dt.timedelta(minutes=1))
        seen = t if seen is None else max(seen, t)
    assert got == want and want


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_incidents_of_the_feed_are_flagged(spark, data_root, scale):
    """The recorded feed has bursts of 500s from 09:12, 404s from 13:40 and 503s from 18:05."""
    flagged = {(r.code, r.start_time) for r in batch.error_spike_anomalies(spark, f"{data_root}/{scale}").collect()}
    at = lambda h, m: dt.datetime(2025, 2, 8, h, m)
    assert {("500", at(9, 13)), ("404", at(13, 45)), ("503", at(18, 6))} <= flagged
    assert len(flagged) < 60


def test_sessions_of_a_hot_client_span_slices(spark):
    from logscope.operators.sessions import client_sessions

    start = dt.datetime(2025, 2, 8, 0, 0, 0)
    # Made-up hits: one busy client every 5 minutes with two long pauses, and a quiet one.
    offsets = [m * 300 for m in range(40)] + [40 * 300 + 3600 + m * 300 for m in range(30)]
    offsets += [offsets[-1] + 7200, offsets[-1] + 7200]
    rows = [(make_line(start + dt.timedelta(seconds=o), 200).replace("10.0.0.1", "192.0.2.10"),) for o in offsets]
    rows += [(make_line(start + dt.timedelta(hours=1), 404).replace("10.0.0.1", "10.9.9.9"),)]
    lines = spark.createDataFrame(rows, "value string")
    got = sorted((r.ip, r.session_start, r.session_end, r.requests)
                 for r in client_sessions(lines, gap_seconds=1800, slices=6).collect())
    t = lambda s: start + dt.timedelta(seconds=s)
    assert got == [
        ("10.9.9.9", t(3600), t(3600), 1),
        ("192.0.2.10", t(0), t(39 * 300), 40),
        ("192.0.2.10", t(40 * 300 + 3600), t(40 * 300 + 3600 + 29 * 300), 30),
        ("192.0.2.10", t(offsets[-1]), t(offsets[-1]), 2),
    ]
