"""Ranked search against scoring every document."""

import math
import re
from collections import Counter, defaultdict

import pytest

from logscope.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    """Every document's score for every item."""
    counted = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holders = defaultdict(int)
    for _, c in counted:
        for t in c:
            holders[t] += 1
    out = set()
    for item, text in items:
        scored = []
        for key, c in counted:
            if key is None or not c:
                continue
            longer = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * longer))
                for t in terms(text)
                if c[t]
            )
            if score:
                scored.append((-score, key))
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)}
    return out


def found(result):
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


# Made-up texts: ties, copies, nulls, no terms, mixed alphabets.
DOCS = [
    (1, "the cat sat on the mat"), (2, "The CAT sat on the mat"), (3, None), (4, ""), (5, "... !"),
    (6, "cat cat cat"), (7, "dog_cat-42 été"), (8, "ÉTÉ été"), (9, "a " * 3000 + "mat"), (10, "x"), (None, "cat"),
    (11, "cat\x0bmat mat"),
]
ITEMS = [(1, "Cat on a mat, a mat"), (2, "été 42"), (3, None), (4, "nowhere"), (None, "dog"), (5, "the the the")]


@pytest.mark.parametrize("postings, query_bytes", [(1_000_000, 1_000_000), (2, 20)])
def test_odd_rows(spark, monkeypatch, postings, query_bytes):
    monkeypatch.setattr(ranked_search, "GROUP_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    docs = spark.createDataFrame([(*d, 0, "") for d in DOCS], "doc_id long, text string, score int, query string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    for k in (1, 3, 20):
        assert found(ranked_search.top_documents(docs, items, k)) == brute_force(DOCS, ITEMS, k)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame(rows, s) for rows, s in [(DOCS, "doc_id long, text string"), (ITEMS, "item_id int, text string")])
    assert not found(ranked_search.top_documents(docs.limit(0), items, 3))
    assert not found(ranked_search.top_documents(docs, items.limit(0), 3))


def test_whole_tables_in_waves(spark, data_root, monkeypatch):
    monkeypatch.setattr(ranked_search, "GROUP_POSTINGS", 500)
    folder = f"{data_root}/sf0.001"
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
        for name, key in [("documents", "doc_id"), ("benchmark", "item_id")]
    )
    assert found(queries.ranked_documents(spark, folder)) == brute_force(docs, items, 10)
