"""Token sequences of equal length, packed from whole documents where possible.

Documents are dealt to groups at random. A document longer than a sequence fills
sequences of its own; what is left of it, and every shorter document, is packed
first-fit decreasing: from the longest down, each goes into the first sequence
with room. A tournament tree over the sequences' free space finds it in
logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.words import chunks

#: A group is packed when it has so many documents or tokens.
GROUP_DOCS, GROUP_TOKENS = 8_192, 4_000_000

#: Distinct words whose tokens a Python worker remembers, unless it meets more at once.
KNOWN_WORDS = 1_000_000


def pack(
    docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """All documents' tokens as pieces of sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file, the same on all executors, whose
    tokens never reach across white space. Each document ends with the token
    ``end``; a null text is that token alone. One row per piece:

    - ``key``; ``start``: the document's tokens before the piece; ``length``
    - ``ids``: the tokens as little-endian 32-bit numbers
    - ``doc_tokens``: all tokens of the document
    - ``sequence_id`` and ``offset``: the piece's place
    """
    kind = dict(docs.dtypes)[key]
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    # The text takes part, so that rows without a key are dealt out too.
    mixed = texts.withColumn("deal", F.xxhash64("doc", "text"))
    dealt = mixed.repartition("deal").sortWithinPartitions("deal", "doc").drop("deal")
    schema = f"doc {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return dealt.mapInArrow(_packer(tokenizer, length, end), schema).withColumnRenamed("doc", key)


def _packer(path: str, length: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = _words(path, end)
        # As in monotonically_increasing_id: 2**33 sequences for each partition.
        sequence = TaskContext.get().partitionId() << 33
        group, docs, tokens = [], 0, 0
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, first = words.encoded(part.column("text"))
                group.append((part.column("doc"), ids, first))
                docs, tokens = docs + part.num_rows, tokens + len(ids)
                if docs >= GROUP_DOCS or tokens >= GROUP_TOKENS:
                    packed, sequence = _packed(group, length, sequence)
                    yield packed
                    group, docs, tokens = [], 0, 0
        if group:
            yield _packed(group, length, sequence)[0]

    return run


def _packed(group: list[tuple[pa.Array, np.ndarray, np.ndarray]], length: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of a group of documents, in sequences from ``sequence`` on, and the next free one."""
    sizes = np.concatenate([np.diff(first) for _, _, first in group])
    whole = sizes // length
    pieces = -(-sizes // length)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lengths = np.minimum(sizes[doc] - nth * length, length)
    full = nth < whole[doc]
    place, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    place[full] = np.arange(full.sum())
    bins, offset[~full] = first_fit_decreasing(lengths[~full], length)
    place[~full] = bins + full.sum()
    ids = np.concatenate([ids for _, ids, _ in group]).astype("<u4")
    cuts = np.concatenate([[0], np.cumsum(lengths)]) * 4
    data = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids)]
    )
    columns = [
        pa.concat_arrays([docs for docs, _, _ in group]).take(pa.array(doc)),
        pa.array(nth * length),
        pa.array(lengths),
        data.cast(pa.binary()),
        pa.array(sizes[doc]),
        pa.array(place + sequence),
        pa.array(offset),
    ]
    names = ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(columns, names), sequence + int(place.max(initial=-1)) + 1


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size, and what the bin holds before it.

    Bins have ``room`` each. Node ``i`` of the tree holds the most free room below
    it; its children are ``2 * i`` and ``2 * i + 1``, and the bins are the leaves.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins, before = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[i], before[i] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, before


@lru_cache(maxsize=1)
def _words(path: str, end: int) -> WordTokens:
    return WordTokens(path, end)


class WordTokens:
    """A tokenizer that looks at each distinct word once.

    Tokens never reach across white space, so a text's tokens are those of its words.
    The token ``end``, which follows each text, is kept like one more word: the first.
    """

    def __init__(self, path: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has a core of its own
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.array([self.end], np.uint32)
        self.first = np.array([0, 1], np.int32)

    def learn(self, words: list[str]) -> None:
        lists = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        encodings = self.tokenizer.encode_batch(lists, is_pretokenized=True, add_special_tokens=False)
        counts = [np.bincount(np.array(e.word_ids, np.int64), minlength=len(l)) for e, l in zip(encodings, lists)]
        known = len(self.first) - 1
        self.places.update(zip(words, range(known, known + len(words))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(counts), dtype=np.int32)])
        self.ids = np.concatenate([self.ids, *(np.array(e.ids, np.uint32) for e in encodings)])

    def encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The texts' tokens on end, and where each text begins and the last ends."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.places]
        if len(self.places) + len(new) > KNOWN_WORDS:
            self.forget()
            new = distinct
        if new:
            self.learn(new)
        place = np.fromiter((self.places[w] for w in distinct), np.int32, len(distinct))[words.indices.to_numpy()]
        ends = np.asarray(lists.value_lengths()).cumsum(dtype=np.int64)
        place = np.insert(place, ends, 0)
        begin = self.first[place]
        counts = self.first[place + 1] - begin
        running = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        source = np.arange(running[-1], dtype=np.int32) + np.repeat(begin - running[:-1], counts)
        return self.ids[source], running[np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])].astype(np.int64)
