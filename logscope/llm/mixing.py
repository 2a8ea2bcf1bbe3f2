"""Mixtures of sources by Sainte-Laguë apportionment.

A mixture is made of blocks of equally many words. Each training shard gets the
same number of blocks; sources win them by the highest quotients of their target
over the odd numbers, so every shard comes as near to the targets as whole blocks
allow. Within a source a seeded permutation decides which blocks come when; a
source that needs more blocks than it has starts over.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.order import with_running_sums
from logscope.llm.storage import extended

BLOCK_WORDS = 16


@dataclass
class Source:
    """A source's size and target in words, where it starts in the order of all sources, and its blocks per shard."""

    name: str | None
    size: int
    target: float
    start: int
    quotas: list[int]


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size.

    What a full source can't take is shared among the others by weight.
    """
    shares, left, weight = [0.0] * len(sizes), total, float(sum(weights))
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        shares[i] = min(most * sizes[i], left * weights[i] / weight)
        left, weight = left - shares[i], weight - weights[i]
    return shares


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """``seats`` dealt one by one to the highest of votes / 1, votes / 3, votes / 5, ...; ties to the first."""
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    # All but a few seats per party are certain: its exact share less the number of parties.
    won = [max(0, int(v / total * seats) - len(votes)) for v in votes]
    queue = [(-v / (2 * w + 1), i) for i, (v, w) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


def plan(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: int, shards: int) -> list[Source]:
    """The mixture of sources with these sizes; see ``mix``."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    counts = [sizes[s] for s in names]
    wanted = targets(counts, [weights[i % len(weights)] for i in range(len(names))], share * sum(counts), most)
    blocks = round(sum(wanted) / BLOCK_WORDS)
    # The apportionment of more seats never takes one away, so shards are differences of running totals.
    running = [apportion(wanted, blocks * k // shards) for k in range(1, shards + 1)]
    starts = np.concatenate([[0], np.cumsum(counts)]).tolist()
    sources = []
    for i, name in enumerate(names):
        limit = most * -(-counts[i] // BLOCK_WORDS)
        quotas = np.diff([0, *(min(r[i], limit) for r in running)]).tolist()
        sources.append(Source(name, counts[i], wanted[i], starts[i], quotas))
    return sources


def mix(
    docs: DataFrame, key: str, source: str, size: str, weights: Sequence[float], share: float = 1.0, most: int = 2,
    shards: int = 8, seed: int = 0,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (both the source's, in words) and ``taken``.

    ``taken`` lists the words each training shard takes from the document,
    repeats counted; their sum is at most ``most`` times its ``size`` (long, null
    counts as 0). Sources are sorted by code point, null last, and given
    ``weights`` in turn; together they get ``share`` of all words. The sources'
    sizes, one row each, are planned in one place. Give only the columns that
    must travel through a sort; rows may repeat. Columns already named like a result
    are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    docs = docs.withColumn(size, F.coalesce(F.col(size), F.lit(0)).cast("long"))
    sizes = {r[0]: r[1] for r in docs.groupBy(source).agg(F.sum(size)).collect()}
    sources = {s.name: s for s in plan(sizes, weights, share, most, shards)}
    order = [F.col(source).isNull(), F.col(source), F.xxhash64(F.lit(seed), key), F.col(key)]
    placed = with_running_sums(docs, order, [size]).drop("__rank")
    before = f"{size}_before"
    schema = extended(placed, "source_size long, target double, taken array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = [sources[name] for name in batch.column(source).to_pylist()]
            begins = np.asarray(batch.column(before)) - np.array([s.start for s in of], np.int64)
            taken = np.zeros((batch.num_rows, shards), np.int64)
            for s in set(map(id, of)):
                rows = np.flatnonzero([id(x) == s for x in of])
                taken[rows] = _taken(of[rows[0]], begins[rows], np.asarray(batch.column(size))[rows], seed)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * shards), pa.array(taken.reshape(-1))
            )
            new = [pa.array([s.size for s in of], pa.int64()), pa.array([s.target for s in of], pa.float64()), lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return placed.mapInArrow(run, schema).drop(before)


def _taken(source: Source, begins: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Words that each shard takes from documents of one source, which begin at these words of it."""
    blocks = -(-source.size // BLOCK_WORDS)
    totals = np.cumsum(source.quotas)
    taken = np.zeros((len(sizes), len(totals)), np.int64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return taken
    first = begins[full] // BLOCK_WORDS
    count = (begins[full] + sizes[full] - 1) // BLOCK_WORDS - first + 1
    doc = np.repeat(full, count)
    block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    words = np.minimum((block + 1) * BLOCK_WORDS, (begins + sizes)[doc]) - np.maximum(block * BLOCK_WORDS, begins[doc])
    turn = (block * _step(blocks, seed) + seed) % blocks
    while turn.min() < totals[-1]:
        shard = np.searchsorted(totals, turn, side="right")
        comes = shard < len(totals)
        np.add.at(taken, (doc[comes], shard[comes]), words[comes])
        turn = turn + blocks
    return taken


def _step(blocks: int, seed: int) -> int:
    """A factor without a common divisor with ``blocks``, so that its multiples visit every block once.

    It stays below 2**24: products fit 64 bits for sources of up to 2**39 blocks.
    """
    step = min(2**24 - 3, int(blocks * 0.618)) - seed % 97
    step = max(step, 1)
    while gcd(step, blocks) > 1:
        step += 1
    return step
