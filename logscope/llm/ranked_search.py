"""Full-text search with exact scores, through range maxima of posting lists.

A term's posting list holds the documents with the term, in order, and what the
term adds to each one's score. A sparse table over it gives the highest value
between any two places at once. Summed over a query's terms, these maxima bound the
score of every document in an interval.

The search keeps a set of intervals and takes the most promising first: the document
with the highest single value is scored, and splits its interval in two. Intervals
whose bound lies below the k-th best score are dropped.

Documents are searched in groups of bounded size. Each wave of groups starts from
the scores that the earlier waves found, so most groups soon drop everything and
return next to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.storage import parts_for, stored
from logscope.llm.words import chunks, words_of

#: Bytes between terms: all ASCII characters but letters and digits.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes of query text that are searched for together.
QUERY_BYTES = 4_000_000

#: Postings of a group of documents, on average.
GROUP_POSTINGS = 1_000_000

#: How many times as many groups each wave has as all earlier ones together.
WAVE = 16

#: Intervals that are split at a time.
SPLITS = 64


@dataclass
class Queries:
    """Queries as lists of terms: places in ``terms``, which are sorted hashes, and how often each occurs."""

    terms: np.ndarray
    lists: list[tuple[np.ndarray, np.ndarray]]


def top_documents(
    docs: DataFrame, queries: DataFrame, k: int, key: str = "doc_id", query: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each query: ``query``, ``rank`` (from 1), ``key`` and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z count as a-z. A term's weight falls with the number of documents that
    have it, and what it adds grows with its count in the document, the less so the
    longer the document is; the README states the formula. Documents that score 0 are
    left out, ties go to the smaller ``key``, and rows without one only count in the
    statistics. Of several texts for one query the first by code point counts.
    """
    asked = queries.groupBy(F.col(query).alias("query")).agg(F.min(text).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = parts_for(size, QUERY_BYTES)
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        best = _search(texts, part, k)
        found = best if found is None else found.union(best)
    return found.select(F.col("query").alias(query), "rank", F.col("doc").alias(key), "score")


def _search(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``top_documents`` for queries that fit in memory."""
    rows = asked.select("query", "text").collect()
    names = asked.sparkSession.createDataFrame([(i, r.query) for i, r in enumerate(rows)], _numbered(asked))
    queries = parsed([r.text for r in rows])
    kind = texts.schema["doc"].dataType.simpleString()
    index = stored(texts.mapInArrow(_postings(queries.terms), f"doc {kind}, n long, terms array<int>, counts array<int>"))
    total = index.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.sum(F.size("terms"))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row per query term
    weights = np.zeros(len(queries.terms), np.int64)
    for term, count in held:
        weights[term] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * count + 1)))
    groups = parts_for(total[2] or 0, GROUP_POSTINGS)
    group = F.pmod(F.xxhash64("doc"), F.lit(groups)).alias("group")
    index = index.where("doc is not null and size(terms) > 0").select(group, "*")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    found, floors, start = None, np.zeros(len(rows), np.int64), 0
    while start < groups:
        end = min(groups, start * WAVE + 1)
        wave = index.where((F.col("group") >= start) & (F.col("group") < end))
        run = _searcher(queries, weights, total[0], total[1], k, floors)
        more = wave.groupBy("group").applyInArrow(run, f"query int, doc {kind}, score long")
        more = more if found is None else more.union(found.drop("rank"))
        found = stored(more.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
        if end < groups:
            for r in found.where(F.col("rank") == k).select("query", "score").collect():  # one row per query
                floors[r.query] = r.score
        start = end
    return found.join(F.broadcast(names.toDF("query", "name")), "query").select(
        F.col("name").alias("query"), "rank", "doc", "score"
    )


def _numbered(asked: DataFrame) -> str:
    return f"number int, query {asked.schema['query'].dataType.simpleString()}"


def parsed(texts: list[str | None]) -> Queries:
    words = words_of(pa.array(texts, pa.string()), lower=True, gaps=GAPS)
    terms, places = np.unique(words.hashes(), return_inverse=True)
    return Queries(terms, [np.unique(places[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])])


def _postings(known: np.ndarray):
    """Each document's number of terms, and its counts of the ``known`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part.column("text"), lower=True, gaps=GAPS)
                hashes = words.hashes()
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                here = np.flatnonzero(known[place] == hashes) if len(known) else np.zeros(0, np.int64)
                doc = np.searchsorted(words.first, here, side="right") - 1
                pairs, counts = np.unique(doc * len(known) + place[here], return_counts=True)
                doc, term = np.divmod(pairs, max(len(known), 1))
                cuts = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (term, counts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(np.diff(words.first)), *lists], ["doc", "n", "terms", "counts"]
                )

    return run


def _searcher(queries: Queries, weights: np.ndarray, docs: int, length: int, k: int, floors: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table["doc"]))
        n = table["n"].to_numpy()
        longer = 100 - 75 + 75 * n * docs // length
        lists = table["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(n)), np.asarray(lists.value_lengths()))
        term, count = (np.asarray(table[c].combine_chunks().flatten(), np.int64) for c in ("terms", "counts"))
        values = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * longer[owner]))
        postings = Postings(term, owner, values, len(queries.terms))
        hits = [postings.best(*q, k, floor) for q, floor in zip(queries.lists, floors)]
        query = np.repeat(np.arange(len(hits), dtype=np.int32), [len(h[0]) for h in hits])
        doc, score = (np.concatenate([h[i] for h in hits]) for i in (0, 1))
        return pa.table([pa.array(query), table["doc"].combine_chunks().take(pa.array(doc)), pa.array(score)], ["query", "doc", "score"])

    return run


class Postings:
    """The posting lists of a group of documents, end to end, and their sparse table.

    ``highest[j, i]`` is the place of the highest value among the ``2 ** j``
    postings from ``i`` on.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, values: np.ndarray, n_terms: int):
        order = np.lexsort((docs, terms))
        self.docs, self.values = docs[order], values[order]
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.span = int(docs.max(initial=0)) + 1
        self.places = terms[order] * self.span + self.docs
        longest = int(np.diff(self.first).max(initial=1))
        self.highest = np.zeros((max(longest, 1).bit_length(), len(docs)), np.int32)
        self.highest[0] = np.arange(len(docs))
        for j in range(1, len(self.highest)):
            half, row = 1 << (j - 1), self.highest[j - 1]
            self.highest[j] = row
            self.highest[j, : len(row) - half] = self._higher(row[: len(row) - half], row[half:])

    def _higher(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.values[a] >= self.values[b], a, b)

    def bounds(self, low: np.ndarray, high: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest score possible in each interval, and the document with the highest single value.

        Row ``i`` of ``low`` and ``high`` bounds the interval's part of each term's list.
        """
        length = high - low
        level = np.frexp(np.maximum(length, 1))[1] - 1
        some = length > 0
        a = self.highest[level, np.where(some, low, 0)]
        top = self._higher(a, self.highest[level, np.where(some, high - (1 << level), 0)])
        values = np.where(some, self.values[top] * repeats, 0)
        return values.sum(axis=1), self.docs[top[np.arange(len(top)), values.argmax(axis=1)]]

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores, none below ``floor`` or 1, and their scores."""
        some = self.first[terms] < self.first[terms + 1]
        terms, repeats = terms[some], repeats[some]
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(terms):
            return best, scores
        floor = max(floor, 1)
        low, high = self.first[terms][None], self.first[terms + 1][None]
        bound, split = self.bounds(low, high, repeats)
        while len(bound):
            order = np.argsort(-bound, kind="stable")
            now, later = order[:SPLITS], order[SPLITS:]
            at = np.searchsorted(self.places, terms * self.span + split[now, None])
            held = (at < high[now]) & (self.docs[np.minimum(at, len(self.docs) - 1)] == split[now, None])
            score = np.where(held, self.values[np.minimum(at, len(self.docs) - 1)] * repeats, 0).sum(axis=1)
            best, scores = np.concatenate([best, split[now]]), np.concatenate([scores, score])
            first = np.lexsort((best, -scores))[:k]
            best, scores = best[first], scores[first]
            if len(best) == k:
                floor = max(floor, int(scores[-1]))
            halves = np.concatenate([low[now], at + held]), np.concatenate([at, high[now]])
            new_bound, new_split = self.bounds(*halves, repeats)
            keep, rest = new_bound >= floor, later[bound[later] >= floor]
            bound, split = np.concatenate([new_bound[keep], bound[rest]]), np.concatenate([new_split[keep], split[rest]])
            low, high = np.concatenate([halves[0][keep], low[rest]]), np.concatenate([halves[1][keep], high[rest]])
        return best[scores >= floor], scores[scores >= floor]
