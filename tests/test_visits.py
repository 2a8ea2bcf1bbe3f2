"""Visitors' steps, funnels and returns, and the request archive, on hand-counted lines. All requests are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logscope.operators import archive, programs, visits
from logscope.plans import batch


def line(ip: str, clock: str, url: str, code: int = 200, method: str = "GET", day: int = 1) -> str:
    return f'{ip} - - [{day:02}/Feb/2025:{clock} +0000] "{method} {url} HTTP/1.1" {code} 12'


def log(spark, values, **columns):
    """A log of one file, with the lines in order."""
    rows = [("f", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_previous_rows_across_slices(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 3 > 0, "busy").otherwise(F.col("id").cast("string")).alias("who"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps all slices
    try:
        steps = visits.with_previous(rows.repartition(7, "id"), "who", ["id"], ["id"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    busy = [i for i in range(4000) if i % 3 > 0]
    before = dict(zip(busy[1:], busy))
    assert len(steps) == 4000 and all((r.previous and r.previous.id) == before.get(r.id) for r in steps)


def test_page_transitions(spark):
    lines = log(spark, [
        line("a", "10:00:00", "/catalogue/x?ref=1"), line("a", "10:30:00", "/catalogue/y"),
        line("a", "11:00:01", "/catalogue/x"), line("a", "11:00:01", "/catalogue/x"),
        line("b", "10:00:01", "/catalogue/y"), line("a", "11:00:00", "/catalogue/z", 404),
        line("a", "11:00:00", "/catalogue/z", method="POST"), line("a", "11:00:00", "/panier"), "junk", "",
    ])
    twice = lines.union(lines.where("line_no < 2"))
    assert found(visits.page_transitions(twice)) == [("/catalogue/x", "/catalogue/x", 1), ("/catalogue/x", "/catalogue/y", 1)]
    assert found(visits.page_transitions(lines.limit(0))) == []


def test_funnel(spark):
    order = ["/catalogue/x", "/panier", "/commande/paiement", "/commande/confirmation"]
    buys = [line("buyer", f"10:00:0{i}", url) for i, url in enumerate(order)]
    same_second = [line("quick", "10:00:00", url) for url in reversed(order)]
    backwards = [line("back", f"10:00:0{9 - i}", url) for i, url in enumerate(order)]
    others = [
        line("again", "09:00:00", "/panier/add"), line("again", "09:00:01", "/catalogue/x"), line("again", "09:00:02", "/panier/add?n=1"),
        line("failed", "09:00:00", "/catalogue/x"), line("failed", "09:00:01", "/panier", 500), line("failed", "09:00:02", "/paniers"),
        line("late", "23:59:59", "/catalogue/x"), line("late", "00:00:00", "/panier", day=2), line("cart", "08:00:00", "/panier", day=3),
    ]
    lines = log(spark, buys + same_second + backwards + others * 2)
    assert found(visits.funnel(lines)) == [(dt.date(2025, 2, 1), 6, 3, 2, 2)]
    assert found(visits.funnel(lines.limit(0))) == []


def test_retention(spark):
    lines = log(spark, [
        line("a", "10:00:00", "/"), line("a", "11:00:00", "/", 500), line("a", "10:00:00", "/", day=3),
        line("b", "10:00:00", "/", day=3), line("c", "10:00:00", "/"), '- - - [bad] "GET / HTTP/1.1" 200 1',
    ])
    one, three = dt.date(2025, 2, 1), dt.date(2025, 2, 3)
    assert found(visits.retention(lines)) == [(one, one, 2), (one, three, 1), (three, three, 1)]


def test_broken_links(spark):
    lost = line("a", "10:00:00", "/gone?x=É", 404)
    lines = log(spark, [
        f'{lost} "http://x/ É\t?" "agent"', f'{lost} "http://x/ É\t?" ""', f'{lost} "-" "agent"', f'{lost} "" "agent"', lost,
        f'{line("a", "10:00:00", "/found")} "http://x/" "agent"', f'{lost} "two\nlines" "agent"', f'{lost} "a" "b" "c"', "",
    ])
    assert found(visits.broken_links(lines)) == [("/gone?x=É", "http://x/ É\t?", 2), ("/gone?x=É", "two\nlines", 1)]


def test_archive_loads_each_line_once(spark, scratch):
    lines = log(spark, [line("a", "10:00:00", "/"), line("a", "10:00:00", "/", day=2), "junk", "", line("a", "25:00:00", "/")])
    lines = lines.select(F.lit("stored").alias("source"), "*")
    requests, rejected = archive.archive(spark, f"{scratch}/archive")
    archive.load(lines.where("line_no < 3").union(lines.where("line_no = 0")), f"{scratch}/archive")
    assert (requests.read().count(), rejected.read().count()) == (2, 1)
    for _ in range(2):
        archive.load(lines, f"{scratch}/archive")
        assert sorted(r.line_no for r in requests.read().collect()) == [0, 1, 4]
        assert found(rejected.read()) == [("stored", "f", 2, "junk"), ("stored", "f", 3, "")]
    days = {part: len(folders) for part, folders in requests.latest()[1].items()}
    assert days == {"2025-02-01": 1, "2025-02-02": 1, "__HIVE_DEFAULT_PARTITION__": 1}
    archive.load(lines.select(F.lit("live").alias("source"), "file_name", "line_no", "value"), f"{scratch}/archive")
    assert requests.read().count() == 6


def test_archive_mends_a_load_lost_half_way(spark, scratch, monkeypatch):
    lines = log(spark, [line("a", "10:00:00", "/"), "junk"]).select(F.lit("stored").alias("source"), "*")
    append = archive.VersionedTable.append
    with monkeypatch.context() as lost:
        lost.setattr(archive.VersionedTable, "append", lambda t, rows, part: 1 / 0 if "rejected" in t.path else append(t, rows, part))
        try:
            archive.load(lines, f"{scratch}/archive")
        except ZeroDivisionError:
            pass
    archive.load(lines, f"{scratch}/archive")
    assert [t.read().count() for t in archive.archive(spark, f"{scratch}/archive")] == [1, 1]


def test_programs_stand_out_by_what_they_ask_for(spark):
    sections = ["catalogue", "panier", "api", "static"]
    visitor = lambda who, n: [line(who, "10:00:00", f"/{sections[(i * i + i // 4) % 4]}/{i}") for i in range(n)]
    values = [v for i in range(60) for v in visitor(f"v{i}", 4 + i)]
    values += [line("probe", "10:00:00", "/api/health")] * 900 + [line("scanner", "10:00:00", f"/x{i}/") for i in range(200)]
    values += [line("once", "10:00:00", "/api/a"), line("twice", "10:00:00", "/rare"), line("twice", "10:00:00", "/rare"), "junk"]
    lines = log(spark, values)
    assert {r.ip for r in programs.programs(lines).collect()} == {"probe", "scanner"}
    assert programs.programs(lines.limit(0)).count() == 0


def test_the_uptime_probe_is_a_program(spark, data_root):
    found = {r.ip: r.requests for r in batch.bot_clients(spark, f"{data_root}/sf0.01").collect()}
    assert "192.0.2.10" in found and len(found) < 20
