"""Removal of long passages that repeat anywhere in a corpus.

Runs of ``window`` words are the edges of a de Bruijn graph over the corpus. An
edge that was seen earlier (in a document with a smaller key, or earlier in the
same one) marks its words as repeated; overlapping edges join into one passage.

Most edges occur once, and those never leave their document. Each edge is
represented by an anchor, the short word sequence in it with the smallest hash;
equal edges have equal anchors. Edges whose anchor is unique in the corpus are
unique too, so only the rest are compared in full, and source coordinates decide
which occurrence is the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.words import Words, chunks, mixed, sequence_hashes, words_of

LAST = np.uint64(2**64 - 1)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_removed`` and ``kept`` (its other words, joined by one space).

    Words are compared unchanged. Documents shorter than ``window`` words stay
    whole, null texts have no words, and rows without a key stay as they are.
    Rows that share a key count as one document. ``window`` is 8 at least.
    """
    kind = dict(docs.dtypes)[key]
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    anchors = texts.where("doc is not null").mapInArrow(_anchors(window), f"anchor long, doc {kind}, place int")
    unique = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("doc").alias("doc"), F.min("place").alias("place"))
        .where("n = 1")
        .groupBy("doc")
        .agg(F.collect_list("place").alias("unique"))
    )
    # Both joins read the same shuffled texts, as long as neither filters them; the
    # short lists are the hashed side.
    marked = texts.join(unique.hint("shuffle_hash"), "doc", "left")
    edges = marked.mapInArrow(
        _edges(window), f"edge long, check int, doc {kind}, place int"
    )
    first = (
        edges.groupBy("edge", "check")
        .agg(F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place"))
        .groupBy("doc")
        .agg(F.collect_list("place").alias("first"))
    )
    return marked.join(first.hint("shuffle_hash"), "doc", "left").mapInArrow(
        _kept(window), f"doc {kind}, n_words long, n_removed long, kept string"
    ).withColumnRenamed("doc", key)


class Edges:
    """The runs of ``window`` words within each text, by the place of their first word."""

    def __init__(self, words: Words, window: int):
        self.words, self.window = words, window
        self.hashes = words.hashes()
        n = len(self.hashes)
        spread = min(16, window - 4)  # anchors have the words that are left
        self.span = 1 << (spread.bit_length() - 1)
        doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        self.doc = doc
        self.place = np.arange(n) - words.first[doc] if n else np.zeros(0, np.int64)
        left = words.first[doc + 1] - np.arange(n) if n else np.zeros(0, np.int64)
        self.whole = left >= window
        size = window - self.span + 1
        self.anchors = np.full(n, LAST)
        short = sequence_hashes(self.hashes, size)
        self.anchors[: len(short)] = short
        self.anchors[left < size] = LAST
        self.least = self._sliding(self.anchors, np.minimum, LAST)

    def _sliding(self, values: np.ndarray, pick, beyond: np.uint64) -> np.ndarray:
        """``pick`` over each value and the ``span`` - 1 after it."""
        size = 1
        while size < self.span:
            shifted = np.full(len(values), beyond)
            shifted[:-size] = values[size:]
            values = pick(values, shifted)
            size *= 2
        return values

    def chosen(self) -> np.ndarray:
        """Places whose anchor represents at least one edge."""
        least = np.where(self.whole, self.least, np.uint64(0))
        most = self._sliding(least[::-1], np.maximum, np.uint64(0))[::-1]
        return np.flatnonzero((most == self.anchors) & (self.anchors != LAST))

    def recurring(self, unique: np.ndarray) -> np.ndarray:
        """Places of the edges whose anchor is not among those at the ``unique`` places."""
        only = np.full(len(self.anchors), LAST)
        only[unique] = self.anchors[unique]
        return np.flatnonzero(self.whole & (self._sliding(only, np.minimum, LAST) != self.least))


def _places(lists: pa.Array, words: Words) -> np.ndarray:
    """Lists of places within each text as places among all words."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)
    return np.asarray(lists.flatten(), dtype=np.int64) + np.repeat(words.first[:-1], sizes)


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                edges = Edges(words_of(part.column("text")), window)
                at = edges.chosen()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(edges.anchors[at].view(np.int64)),
                        part.column("doc").take(pa.array(edges.doc[at])),
                        pa.array(edges.place[at].astype(np.int32)),
                    ],
                    ["anchor", "doc", "place"],
                )

    return run


def _edges(window: int):
    """Each recurring edge once per document, where it first starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                edges = Edges(words_of(part.column("text")), window)
                at = edges.recurring(_places(part.column("unique"), edges.words))
                at = at[np.asarray(part.column("doc").is_valid())[edges.doc[at]]]
                hashes = sequence_hashes(edges.hashes, window)[at]
                _, once = np.unique(mixed(hashes + edges.doc[at].astype(np.uint64)), return_index=True)
                at, hashes = at[once], hashes[once]
                # A second hash, so that chance never makes two of very many edges equal.
                check = mixed(sequence_hashes(mixed(edges.hashes + np.uint64(1)), window)[at]) >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array(check.astype(np.uint32).view(np.int32)),
                        part.column("doc").take(pa.array(edges.doc[at])),
                        pa.array(edges.place[at].astype(np.int32)),
                    ],
                    ["edge", "check", "doc", "place"],
                )

    return run


def _kept(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                edges = Edges(words_of(part.column("text")), window)
                words = edges.words
                repeated = np.zeros(len(words.starts), bool)
                repeated[edges.recurring(_places(part.column("unique"), words))] = True
                repeated[_places(part.column("first"), words)] = False
                keyless = np.asarray(part.column("doc").is_null())
                repeated &= ~keyless[edges.doc]
                begins = np.flatnonzero(repeated)
                change = np.zeros(len(repeated) + 1, np.int64)
                change[begins] += 1
                change[begins + window] -= 1
                keep = np.cumsum(change[:-1]) == 0
                counts = np.diff(words.first)
                kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
                raw, bounds = words.data.tobytes(), words.offsets.tolist()
                texts = []
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    of = raw[bounds[i] : bounds[i + 1]].split()
                    texts.append(b" ".join(of if kept[i] == b - a else compress(of, keep[a:b].tolist())))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc"),
                        pa.array(counts),
                        pa.array(counts - kept),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc", "n_words", "n_removed", "kept"],
                )

    return run
