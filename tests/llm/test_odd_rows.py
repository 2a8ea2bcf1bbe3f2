"""Nulls, empty tables and texts, repeated rows. All credentials here are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logscope.llm import decontamination, filter_audit, language, mixing, near_duplicates, repeats, secret_scan, sharding
from logscope.llm import top_scores, url_rules, warc

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage), (2, f"new {passage}\tend"), (3, None), (4, ""), (None, passage), (5, " \n"), (6, "é" * 50_000)]
    return spark.createDataFrame(rows, DOCS)


def test_repeats(spark, docs):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert found[1][:2] == (30, 0) and found[2] == (32, 30, "new end") and found[None][:2] == (30, 0)
    assert found[3] == found[4] == found[5] == (0, 0, "") and found[6][:2] == (1, 0)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {1: (1, True), 2: (1, False), None: (None, True), **{i: (i, True) for i in (3, 4, 5, 6)}}


def test_archives(spark):
    rows = [(1, None, "a"), (2, "http://x.org/a b\r\n", None), (3, "http://x.org", "a"), (4, "http://x.org", "é")]
    pages = spark.createDataFrame(rows, "id long, url string, html string")
    read = warc.read_archives(warc.write_archives(pages, "id", "url", "html"), payload=True).collect()
    found = {r.id: (r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for r in read}
    assert found["1"] == ("response", None, "a") and found["3"] == ("revisit", "1", None)
    assert found["4"][2] == "é" and found["2"][0] == "response"
    assert warc.read_archives(warc.write_archives(pages.limit(0), "id", "url", "html")).count() == 0


def test_checked_tokens(spark):
    body = b"0123456789abcdefghijABCDEFGHIJ"
    good = (b"ghp_" + body + secret_scan.checksum(body)).decode()
    texts = spark.createDataFrame([(f"é {good}",), (f"{good[:-1]}!",), (None,)], "text string")
    found = [[tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(texts).collect()]
    assert found == [[("checked", 2, 42)], [], []]


def test_addresses_and_vectors(spark):
    rules = spark.createDataFrame([("a.org", "/x", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, None), (2, "http://B.A.org/xy?q"), (2, "http://B.A.org/xy?q")], "id long, url string")
    found = sorted(map(tuple, url_rules.judge(pages, rules, "id", "url").collect()), key=str)
    assert found == [(1, "", "", None, "allow"), *[(2, "b.a.org", "/xy", "a.org/x", "block")] * 2]
    for extra in ([("", "", "block")], [("", "", "block")] * 2, [("", "", "block"), ("", "", "allow")]):
        everywhere = rules.union(spark.createDataFrame(extra, rules.schema))
        found = sorted(r.id for r in url_rules.judge(pages, everywhere, "id", "url").where("verdict = 'block'").collect())
        assert found == [1, 2, 2]
    assert url_rules.judge(pages.limit(0), rules, "id", "url").count() == 0
    assert url_rules.judge(pages, rules.limit(0), "id", "url").count() == 3
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, None), (4, [])], "id long, v array<long>")
    best = top_scores.top_scores(rows, rows.where(F.col("id") == 1), "id", "v", 5).collect()
    assert [(r.id, r.score) for r in sorted(best, key=lambda r: r["rank"])] == [(2, 3), (4, 0)]
    assert top_scores.top_scores(rows.limit(0), rows.limit(0), "id", "v", 5).count() == 0


def test_leaks_in_documents_shorter_than_the_item(spark):
    words = [f"w{i}" for i in range(30)]
    texts = {1: words[:-1], 2: words[3:], 3: words[:25], 4: words[:24], 5: [*words[:20], "new"], 6: words}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], DOCS)
    items = spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: (r.start, round(r.similarity * 26)) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {1: (0, 25), 2: (0, 23), 3: (0, 21), 6: (0, 26)}


def test_leaks_of_short_items_without_their_last_word(spark):
    texts = [[f"a{i}x{k}" for k in range(9)] for i in range(600)]
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(t[:-1])) for i, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(i, i) for i in range(600)}


def test_columns_named_like_results_are_replaced(spark):
    names = ["Score", "lang_pred", "secrets", "rank", "Shard", "slot", "target", "copy"]
    docs = spark.createDataFrame([(i, f"word {i}", *("old" for _ in names)) for i in range(6)], ["doc_id", "text", *names])
    docs = docs.withColumn("size", F.lit(2).cast("long"))
    results = {
        "score": language.identify(docs, {"en": "some words"}),
        "secrets": secret_scan.find_secrets(docs),
        "shard": sharding.shard(docs, [sharding.size_step(F.col("size"))], "doc_id", 2),
        "target": mixing.mix(docs, "doc_id", "text", "size", (1,)),
        "copy": filter_audit.with_copies(docs, "doc_id", "text"),
    }
    for name, frame in results.items():
        rows = frame.collect()
        assert len(rows) == 6 and all(r[name] != "old" for r in rows), name
        assert [c.lower() for c in frame.columns].count(name) == 1
    assert {r["rank"] for r in results["shard"].collect()} == {"old"}
