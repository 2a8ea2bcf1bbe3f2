"""Words of many texts at once, as numpy arrays over an Arrow string column.

A word is a longest run of bytes other than gaps: by default the six ASCII
white-space characters (tab, line feed, vertical tab, form feed, carriage
return, space). In UTF-8 no ASCII character occurs inside another one. Null
texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text handled at a time; a longer single text is handled alone.
CHUNK_BYTES = 4_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over the whole range (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit numbers that depend on ``seed`` alone."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)
    return mixed(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


BYTE_VALUES = constants(256, 1)


@dataclass
class Words:
    """The words of some texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    gaps: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        longest = int((self.ends - self.starts).max())
        begin = self.starts[0]
        spans = np.diff(np.append(self.starts, len(self.data)))
        place = np.arange(begin, len(self.data)) - np.repeat(self.starts, spans)
        np.minimum(place, longest - 1, out=place)
        values = np.where(self.gaps, 0, BYTE_VALUES)[self.data[begin:]] * constants(longest, 2)[place]
        return mixed(np.add.reduceat(values, self.starts - begin))


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes on end, and where each text begins and the last ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """The words of a column of texts; ``lower`` turns A-Z into a-z first. ``gaps`` marks the bytes between words."""
    data, offsets = bytes_of(texts)
    if lower:
        data = LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, gaps, offsets, none, none, np.zeros(len(offsets), np.int64))
    space = gaps[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[offsets < len(data)]] = True
    after[offsets[offsets > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return Words(data, gaps, offsets, starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive values, by the place where it starts.

    Runs are put together from halves, so the work grows with log(n).
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    whole, length = None, 0
    power, size = hashes, 1
    while True:
        if n & size:
            whole = power if whole is None else _joined(whole, power[length:], size)
            length += size
        if length == n:
            return whole[: len(hashes) - n + 1]
        power = _joined(power, power[size:], size)
        size *= 2


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    n = min(len(left), len(right))
    salt = constants(2, 3 + size)
    return mixed(left[:n] * salt[0] + mixed(right[:n] + salt[1]))


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``CHUNK_BYTES`` of text each, whole rows only."""
    sizes = np.asarray(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64)
    group = np.cumsum(sizes) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
