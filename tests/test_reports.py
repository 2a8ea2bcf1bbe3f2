"""Counts, status report, labels, shares and top-k on built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from logscope.functions.labels import OTHER_CODE
from logscope.operators import counts, reports

STAMP = "[02/Feb/2025:15:19:50 +0000]"


def sample_lines():
    """Ten valid requests from ten clients, in the shape of a shop's log (made up)."""
    spec = [
        ("192.168.1.10", "GET", "/products?id=1", 200, 1707),
        ("192.168.1.11", "POST", "/user/login", 404, 2300),
        ("192.168.1.12", "PUT", "/api/cart", 404, 5120),
        ("192.168.1.13", "DELETE", "/api/cart?id=7", 301, 14454),
        ("192.168.1.14", "OPTIONS", "/api", 404, 2048),
        ("192.168.1.15", "GET", "/products", 403, 3333),
        ("192.168.1.16", "GET", "/user", 404, 4000),
        ("192.168.1.17", "POST", "/api/order", 500, 6000),
        ("192.168.1.18", "GET", "/products?id=3", 301, 7000),
        ("192.168.1.19", "GET", "/user/profile", 404, 8000),
    ]
    return [f'{ip} - - {STAMP} "{m} {u} HTTP/1.1" {c} {s}' for ip, m, u, c, s in spec]


def test_report_on_sample_lines(spark):
    lines = spark.createDataFrame([(v,) for v in sample_lines()] + [("junk",)], "value string")
    got = {r.code: (r["count"], r.description, r.frequence) for r in reports.http_code_report(lines).collect()}
    assert got == {
        404: (5, "Ressource non trouvée", 0.5),
        301: (2, "Redirection", 0.2),
        200: (1, "Succès de la requête", 0.1),
        403: (1, "Accès refusé", 0.1),
        500: (1, "Erreur interne du serveur", 0.1),
    }
    assert counts.total_requests(lines).collect()[0].total == 10


def test_top_k_ties_break_by_key(spark):
    lines = spark.createDataFrame([(v,) for v in sample_lines()], "value string")
    top = [r.ip for r in counts.top_k(counts.count_valid_by(lines, ["ip"]), "ip", 3).collect()]
    assert top == ["192.168.1.10", "192.168.1.11", "192.168.1.12"]


def test_published_counts_get_labels_and_shares(spark):
    # Status counts of a 4,369,067-line log whose shares are known to four places.
    published = [(200, 874321), (403, 874062), (404, 873765), (301, 873596), (500, 873323)]
    df = spark.createDataFrame(published, "code int, count long")
    from logscope.functions.labels import default_labels

    got = {r.code: r.frequence for r in reports.status_report(df, default_labels(spark)).collect()}
    assert sum(c for _, c in published) == 4369067
    assert got == {200: 0.2001, 403: 0.2001, 404: 0.2, 301: 0.2, 500: 0.1999}


def test_share_rounds_half_up_exactly(spark):
    from logscope.functions.numeric import share

    df = spark.createDataFrame([(57, 800), (1, 20000), (3, 20000), (0, 5), (5, 0)], "n long, d long")
    got = [r.s for r in df.select(share(F.col("n"), F.col("d")).alias("s")).collect()]
    assert got == [0.0713, 0.0001, 0.0002, 0.0, None]


def test_lookup_labels_keep_text_and_fill_missing(spark):
    lines = spark.createDataFrame(
        [(f'a - - {STAMP} "GET / HTTP/1.1" {c} 1',) for c in (200, 402, 999, 511)], "value string"
    )
    # A made-up lookup: a label with stray spaces, a NULL label, a duplicate-free code set.
    labels = spark.createDataFrame(
        [(200, "Requête traitée"), (402, None), (511, " authentification réseau requise"), (100, "Continuer")],
        "code long, description string",
    )
    got = {r.code: r.description for r in reports.http_code_report(lines, labels).collect()}
    assert got == {200: "Requête traitée", 402: OTHER_CODE, 999: OTHER_CODE, 511: " authentification réseau requise"}


def test_counts_keep_repeated_rows_and_null_keys(spark):
    rows = [(f'a - - {STAMP} "GET / HTTP/1.1" 200 1',)] * 3 + [('a - - [x] "GET / HTTP/1.1" 200 1',), ("",)]
    lines = spark.createDataFrame(rows, "value string")
    from logscope.functions.grammar import utc_date

    by_day = {(r.day, r["count"]) for r in counts.count_valid_by(lines, {"day": utc_date("event_time")}).collect()}
    import datetime as dt

    assert by_day == {(dt.date(2025, 2, 2), 3), (None, 1)}
    dropped = counts.count_valid_by(lines, {"day": utc_date("event_time")}, drop_null_keys=True).collect()
    assert [(r.day, r["count"]) for r in dropped] == [(dt.date(2025, 2, 2), 3)]


def test_top_k_per_group_matches_a_full_sort(spark):
    import random

    rng = random.Random(7)
    # Made-up counts: one dominant group with many keys and many tied counts, two small ones.
    rows = [("big", f"k{i:04d}", rng.randint(1, 20)) for i in range(3000)]
    rows += [("small", f"k{i}", rng.randint(1, 5)) for i in range(7)] + [("tiny", "only", 1)]
    df = spark.createDataFrame(rows, "g string, key string, count long")
    got = [(r.g, r.rank, r.key, r["count"]) for r in
           counts.top_k_per_group(df, "g", "key", k=10, buckets=16).orderBy("g", "rank").collect()]
    want = []
    for g in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, key, c) for i, (_g, key, c) in enumerate(ranked)]
    assert got == want


def test_codes_of_a_log_without_valid_lines(spark):
    line = '10.0.0.1 - - [02/Feb/2025:15:19:50 +0000] "GET /a HTTP/1.1" 404 1'  # made up
    logs = {name: spark.createDataFrame([(v,)], "value string") for name, v in (("live", line), ("stored", "junk"))}
    assert [tuple(r) for r in reports.compare_codes(logs).collect()] == [(404, 1, 0, 1.0, 0.0)]
