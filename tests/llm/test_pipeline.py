"""The stages from raw documents to shards."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from logscope.llm import mixing


@pytest.mark.parametrize("scale", ["odd"])
def test_every_stage_takes_effect(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*columns, "shard", "slot"]
    rows = out.collect()
    known = {r.doc_id: r for r in docs.collect()}
    assert 0 < len({r.doc_id for r in rows}) < len(known)
    assert all(r.text == known[r.doc_id].text for r in rows)
    counts = [sum(r.shard == s for r in rows) for s in range(40)]
    assert max(counts) - min(counts) <= 1


def test_stages_take_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_documents_stay_without_any_known_language(spark):
    rows = [(1, "some plain text", None, "a"), (2, "é", None, "a"), (3, "12 + 3", None, "a"), (4, "", None, "a"), (5, None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert found == {1: None, 2: None}


def test_sources_meet_their_targets_in_whole_documents(spark):
    sizes = {(s, i): 5 + (i * i) % 90 for s in "abc" for i in range(120)}
    rows = [(n, "w " * size, "en", s) for n, ((s, _), size) in enumerate(sizes.items())]
    docs = spark.createDataFrame([*rows, (900, "", "en", "a"), (None, None, "en", None)], "doc_id long, text string, lang string, source string")
    out = corpus_pipeline.weighted_sources(spark, docs, "").collect()
    totals, words = Counter(), Counter()
    for (s, _), size in sizes.items():
        totals[s] += size
    for r in out:
        words[r.source] += len((r.text or "").split())
    target = {s.name: s.target for s in mixing.plan(dict(totals), corpus_pipeline.WEIGHTS, 1.0, 2, 8)}
    assert all(abs(words[s] - target[s]) <= 95 + mixing.BLOCK_WORDS for s in "abc")
    copies = Counter(r.doc_id for r in out)
    assert max(copies.values()) == 2 and copies[900] == copies[None] == 1


def test_clearly_wrong_languages_are_replaced(spark):
    """Two languages of made-up words; document 0 has the other one's label, 2 is too short to tell."""
    syllables = {"de": ["sch", "ung", "ver", "keit", "ein"], "es": ["cion", "dad", "os", "que", "ja"]}
    text = lambda lang, i: " ".join("".join(Random(100 * i + k).choices(syllables[lang], k=2)) for k in range(60))
    truth = {i: "de" if i % 2 else "es" for i in range(60)}
    rows = [(i, text(lang, i), "de" if i == 0 else lang, "a") for i, lang in truth.items()]
    rows[2] = (2, text("es", 2)[:50], "de", "a")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert found == truth | {2: "de"}
