"""Exits, searches, campaign orders, forecasts and reject patterns, on hand-counted lines. All requests are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logscope.operators import forecast, outcomes, rejects
from logscope.plans import batch
from tests.test_visits import found, line, log


def test_error_exits(spark):
    lines = log(spark, [
        line("a", "10:00:00", "/x?1", 404), line("a", "10:00:00", "/x"), line("a", "10:30:00", "/x", 500),
        line("b", "23:59:59", "/x", 404), line("b", "00:00:01", "/y", day=2), line("c", "10:00:00", "/x", 403),
        line("d", "10:59:59", "/z", 500), line("d", "11:30:00", "/z"), "junk", "",
    ])
    twice = lines.union(lines)
    assert found(outcomes.error_exits(twice)) == [("/x", 3, 1, 2, 1), ("/z", 1, 1, 1, 1)]
    assert found(outcomes.error_exits(lines.limit(0))) == []


def test_next_request_of_a_busy_client(spark):
    rows = spark.range(20_000).select(F.lit("busy").alias("ip"), (F.col("id") * 7 % 90_001).alias("t"))
    times = sorted({r.t for r in rows.collect()})
    after = {a: b if b - a <= 5 else None for a, b in zip(times, [*times[1:], 10**9])}
    result = outcomes.with_next(rows, gap_seconds=5).collect()
    assert len(result) == 20_000 and all(r.next == after[r.t] for r in result)


def test_next_keeps_rows_as_they_are(spark):
    rows = [("a", 3599, "x", None), ("a", 3600, None, True), ("a", 3600, None, True), (None, 3500, "y", False), (None, 3601, "z", True),
            ("b", 3500, "x", True), ("b", 3700, "x", False), ("b", 3800, "x", None), (None, None, "no time", True)]
    frame = spark.createDataFrame(rows, "ip string, t long, page string, good boolean")
    after = lambda *nexts: sorted(((*row, n) for row, n in zip(rows, nexts)), key=str)
    assert found(outcomes.with_next(frame)) == after(3600, None, None, 3601, None, 3700, 3800, None)
    assert found(outcomes.with_next(frame, wanted=F.col("good"))) == after(3600, None, None, 3601, None, None, None, None)


def test_error_exits_of_odd_rows(spark):
    # Made-up lines without a file or number, and numbers that come twice.
    rows = [("f", 1, line("a", "10:59:59", "/x", 404)), ("f", 1, line("a", "10:59:59", "/x", 404)), (None, 1, line("a", "11:00:00", "/x")),
            ("f", None, line("b", "10:00:00", "/x", 500)), (None, None, line("c", "10:00:00", "?", 500)), ("f", 2, None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    assert found(outcomes.error_exits(lines)) == [("", 1, 1, 0, 0), ("/x", 2, 1, 1, 1)]


def test_error_exits_move_requests_twice(spark):
    """Once to find repeated lines and once to find the next request; then only counts move."""
    plan = outcomes.error_exits(log(spark, [line("a", "10:00:00", "/x", 404)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3


def test_search_success(spark):
    search = lambda who, clock, q, **more: line(who, clock, f"/recherche?page=1&{q}", **more)
    lines = log(spark, [
        search("a", "10:00:00", "q=++Rouge%20%C3%A0+L%C3%A8vres&q=no"), line("a", "10:30:00", "/catalogue/x"),
        search("b", "10:00:00", "q=rouge+à+lèvres"), line("b", "10:00:00", "/catalogue/x"), line("b", "10:00:01", "/catalogue/x", 404),
        search("c", "10:00:00", "q="), search("c", "10:00:00", "q=%zz"), search("c", "10:00:00", "q=%E9t"), search("c", "10:00:00", "q=5%"),
        search("c", "10:00:00", "q=x", code=500), search("c", "10:00:00", "aq=x"), line("c", "10:00:00", "/recherche"),
    ])
    assert found(outcomes.search_success(lines)) == [("rouge à lèvres", 2, 1)]


def test_campaign_orders(spark):
    done = "/commande/confirmation"
    lines = log(spark, [
        line("a", "10:00:00", "/?ref=x"), line("a", "11:00:00", "/?ref=z&ref=q"), line("a", "11:00:00", "/?a=1&ref=&ref=y"),
        line("a", "12:00:00", f"{done}?n=1"), line("a", "12:30:00", f"{done}?n=1"), line("a", "10:30:00", f"{done}?n=2"),
        line("b", "10:00:00", "/?ref=x"), line("b", "09:00:00", done), line("c", "09:00:00", f"{done}?ref=own"),
        line("d", "09:00:00", "/?ref=gone", 404),
    ])
    expected = [("own", 1, 1), ("x", 2, 1), ("y", 1, 1), ("z", 1, 0), (None, 0, 1)]
    assert found(outcomes.campaign_orders(lines.union(lines))) == sorted(expected, key=str)


def test_forecast_of_steady_traffic(spark):
    hourly = spark.range(24 * 8).where("id % 24 > 2").select(F.col("id").alias("hour"), (F.col("id") % 24 * 10).alias("requests"))
    rows = sorted(forecast.next_day(hourly).collect())
    assert [r.expected for r in rows] == [0, 0, 0, *range(30, 240, 10)]
    assert rows[0].hour_start == dt.datetime(1970, 1, 9)
    assert forecast.next_day(hourly.limit(0)).count() == 0


def test_forecast_of_a_held_out_day(spark, data_root):
    hourly = forecast.hourly_requests(batch._log(spark, f"{data_root}/sf0.1")).toPandas()
    day = hourly.groupby(hourly.hour // 24).requests.sum()
    last = day[day > day.median() / 2].index.max()
    past = spark.createDataFrame(hourly[hourly.hour // 24 < last])
    expected = {int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600: r.expected for r in forecast.next_day(past).collect()}
    real = dict(hourly[hourly.hour // 24 == last].itertuples(index=False))
    off = sum(abs(real.get(h, 0) - n) for h, n in expected.items())
    assert len(expected) == 24 and off < 0.25 * sum(real.values())


def test_malformed_patterns(spark):
    good = line("a", "10:00:00", "/")
    lines = log(spark, [good, f'{good} "-" "agent"', f'{good} "/x" "agent"', good.replace("GET", "get"), good[:12], "", good.replace(" 200", " 20é")])
    patterns = {(r.field, r["shape"]): r.lines for r in rejects.malformed_patterns(lines).collect()}
    assert patterns == {
        ("end", ' "-"'): 1, ("end", ' "/x"'): 1, ("method", '"x'): 1, ("time", "[x"): 1, ("ip", ""): 1, ("code", "xé"): 1,
    }
