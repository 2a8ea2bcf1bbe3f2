"""Packed sequences hold every token once, and first-fit decreasing is exact."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logscope.llm import packing, queries


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made-up texts: odd white space, contractions, accents that compose, special tokens, long and empty ones.
TEXTS = [
    "It's  the\tend.\r\n\x0bNew line", "Café ́x ÉTÉ İstanbul ΣΑΣ", "a<|endoftext|>b <|endoftext|>", None, "", " \n ",
    "word " * 900, "x" * 3000, "日本語 テキスト 🙂🙂", "it 's don' t", "\x1cfoo\x85bar baz", "same text", "same text",
]


def test_every_token_once(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 5)
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS)] + [(None, "no key", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=64, end=2).collect()
    places, held = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        places[p.sequence_id].append((p.offset, p.length))
        held[p.doc_id].append((p.start, ids, p.doc_tokens))
    for spans in places.values():
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    assert len(held) == len(rows)
    for key, text, *_ in rows:
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [t for _, ids, _ in sorted(held[key]) for t in ids] == tokens
        assert {n for *_, n in held[key]} == {len(tokens)}
    assert packing.pack(docs.limit(0), path).count() == 0


def test_first_fit_decreasing():
    deal = random.Random(3)
    for n in (0, 1, 2, 7, 300):
        sizes = [deal.randint(1, 100) for _ in range(n)]
        used, expected = [], [None] * n
        for i in sorted(range(n), key=lambda i: -sizes[i]):
            b = next((b for b, u in enumerate(used) if u + sizes[i] <= 100), len(used))
            used += [0] * (b == len(used))
            expected[i] = (b, used[b])
            used[b] += sizes[i]
        bins, before = packing.first_fit_decreasing(np.array(sizes, np.int64), 100)
        assert list(zip(bins.tolist(), before.tolist())) == expected


def test_little_padding(spark, data_root):
    pieces = queries.packed_documents(spark, f"{data_root}/sf0.01")
    filled = pieces.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert filled.max() <= 4096
    assert filled.sum() / (4096 * len(filled)) > 0.95
