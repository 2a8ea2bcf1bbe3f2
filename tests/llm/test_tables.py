"""Whole-table results against plain, exhaustive versions."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from logscope.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_languages(spark, folder, documents):
    found = by_id(queries.document_languages(spark, folder))
    assert set(found) == {d.doc_id for d in documents}
    right = checked = 0
    for d in documents:
        r = found[d.doc_id]
        assert r.held_out == (zlib.crc32(str(d.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        if not re.search(r"[^\W\d_]", d.text or ""):
            assert r.lang_pred == "und"
        elif r.held_out and d.lang:
            checked, right = checked + 1, right + (r.lang_pred == d.lang)
    assert right >= 0.95 * checked > 10


def test_shards(spark, folder, documents):
    found = by_id(queries.document_shards(spark, folder))
    assert set(found) == {d.doc_id for d in documents}
    slots = defaultdict(list)
    for d in documents:
        r, data = found[d.doc_id], (d.text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(40)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(documents)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_secrets(spark, folder, documents):
    kinds = {
        "assign": (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = by_id(queries.document_secrets(spark, folder))
    for d in documents:
        spans = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, (pattern, holds)) in enumerate(kinds.items())
            for m in re.finditer(pattern, d.text or "")
            if holds(m)
        ]
        r, listed = found[d.doc_id], ",".join(s for *_, s in sorted(spans))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == i for s in spans) for i in range(3))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_archive(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    first = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(p.html or "", p.page_id)
    found = by_id(queries.page_archive(spark, folder), "page_id")
    assert len(found) == len(pages)
    for p in pages:
        r, data = found[p.page_id], (p.html or "").encode()
        source = first[p.html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if source == p.page_id else ("revisit", source))


def test_repeats(spark, folder, documents):
    seen, found = set(), by_id(queries.documents_without_repeats(spark, folder))
    for d in sorted(documents, key=lambda d: d.doc_id):
        words = SPACED.findall(d.text or "")
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i : i + 20])
            if run in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(run)
        left = [w for w, k in zip(words, keep) if k]
        r = found[d.doc_id]
        assert (r.n_words, r.n_removed) == (len(words), len(words) - len(left)), d.doc_id
        assert r.kept_sha256 == hashlib.sha256(" ".join(left).encode()).hexdigest()


def test_verdicts(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = by_id(queries.page_verdicts(spark, folder), "page_id")
    assert len(found) == len(pages)
    for p in pages:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", p.url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + q), v, h + q) for h, q, v in queries.RULES if f".{host}".endswith(f".{h}") and path.startswith(q)]
        _, verdict, rule = max(fits, default=(0, "allow", None))
        assert tuple(found[p.page_id]) == (p.page_id, host, path, rule, verdict)


def test_mixture(spark, folder, documents):
    found = by_id(queries.source_mixture(spark, folder))
    sizes, taken = Counter(), Counter()
    for d in documents:
        r = found[d.doc_id]
        assert r["size"] == len(SPACED.findall(d.text or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[d.source] += r["size"]
        taken[d.source] += r.taken
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if target[s] > 2 * sizes[s] + 1e-6}
        if not over:
            break
        full |= over
    for d in documents:
        r = found[d.doc_id]
        assert r.source_size == sizes[d.source] and r.target == pytest.approx(target[d.source])
    assert all(abs(taken[s] - target[s]) <= 40 for s in names)
    assert found == by_id(queries.source_mixture(spark, folder))


def test_nearest(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    whole = {
        r.vec_id: np.floor(np.array(r.embedding, dtype=float) * 64).astype(int)
        for r in rows
        if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)
    }
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, folder).collect()}
    expected = {}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores)}
    assert found == expected


def sets_of(documents, size):
    sets = {}
    for d in documents:
        words = SPACED.findall(re.sub("[A-Z]", lambda c: c[0].lower(), d.text or ""))
        n = min(size, len(words))
        sets[d.doc_id] = frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if n else frozenset()
    return sets


def test_groups(spark, folder, documents):
    sets = sets_of(documents, 2)
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= 80 * (len(x) + len(y) - common) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = {d: low if g == high else g for d, g in group.items()}
    found = by_id(queries.document_groups(spark, folder))
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items()} == {
        d: (len(sets[d]), group[d], group[d] == d) for d in sets
    }


def test_leaks(spark, folder, documents):
    def runs(text):
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    items = {r.item_id: runs(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    items = {i: r for i, r in items.items() if r}
    tests = {i: Counter(r) for i, r in items.items()}
    known = {run for r in items.values() for run in r}
    expected = set()
    for d in documents:
        text = runs(d.text)
        if known.isdisjoint(text):
            continue
        for i, test in tests.items():
            n = len(items[i])
            for start in range(max(1, len(text) - n + 1)):
                window = Counter(text[start : start + n])
                common = sum((window & test).values())
                if common >= 0.8 * (window.total() + n - common):
                    expected.add((d.doc_id, i))
    found = queries.benchmark_leaks(spark, folder).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 0
