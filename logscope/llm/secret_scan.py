"""Secrets in text: keys, passwords and tokens.

One pass of an Aho-Corasick automaton finds the words that introduce a secret;
regular expressions are tried only at those places. Kinds that carry a checksum
are reported only if it is right, which rules out look-alikes. Long hexadecimal
runs have no introducing word and are found by their length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logscope.llm.storage import extended
from logscope.llm.words import bytes_of, chunks

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
#: A prefix, 30 random characters and the CRC-32 of those in six base-62 digits.
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")

#: Looked for in lower-cased text.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked",
    "npm_": "checked",
}

SHORTEST_VALUE, SHORTEST_ACCESS, SHORTEST_HEX = 6, 20, 24

HEX = np.zeros(256, dtype=bool)
HEX[[*b"0123456789abcdef"]] = True

DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end), by start, then kind.

    Places count characters (code points) from 0, the end is exclusive. Spans of
    one kind don't overlap; those of different kinds may. Null and empty texts
    have none. A column already called ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    schema = extended(docs, "secrets array<struct<kind:string,start:long,end:long>>")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                data, offsets = bytes_of(part.column(text))
                found = pa.array(spans(data, offsets), kind)
                yield pa.RecordBatch.from_arrays([*part.columns, found], schema.names)

    return docs.mapInArrow(run, schema)


def checksum(value: bytes) -> bytes:
    """The CRC-32 of ``value`` in six base-62 digits."""
    rest, digits = zlib.crc32(value), []
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits.append(DIGITS[digit])
    return bytes(reversed(digits))


def spans(data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
    """Secrets of each of the texts that lie on end in ``data``."""
    raw = data.tobytes()
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
    bounds = offsets.tolist()
    places = sorted((end - len(word) + 1, kind) for end, (word, kind) in _keywords().iter(raw.lower().decode("latin-1")))
    done = dict.fromkeys(KINDS, 0)
    for start, kind in places:
        if start < done[kind]:
            continue
        doc = bisect_right(bounds, start) - 1
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(raw, start, bounds[doc + 1])
        if match:
            done[kind] = match.end()
            if _holds(kind, match):
                found[doc].append((start, KINDS.index(kind), match.end()))
    for start, end in zip(*_hex_runs(data, offsets)):
        found[bisect_right(bounds, start) - 1].append((start, KINDS.index("hex"), end))
    return [_in_characters(data, bounds[doc], sorted(x)) if x else [] for doc, x in enumerate(found)]


@lru_cache(maxsize=1)
def _keywords():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (word, kind))
    automaton.make_automaton()
    return automaton


def _holds(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= SHORTEST_VALUE
    if kind == "access":
        return len(match[0]) >= SHORTEST_ACCESS
    return checksum(match[1]) == match[2]


def _hex_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of the long runs of hexadecimal digits within one text each."""
    if not len(data):
        return [], []
    is_hex = HEX[data]
    begins = is_hex.copy()
    begins[1:] &= ~is_hex[:-1]
    cuts = offsets[offsets < len(data)]
    begins[cuts] = is_hex[cuts]
    ends = is_hex.copy()
    ends[:-1] &= ~is_hex[1:]
    cuts = offsets[offsets > 0] - 1
    ends[cuts] = is_hex[cuts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = stops - starts >= SHORTEST_HEX
    return starts[long].tolist(), stops[long].tolist()


def _in_characters(data: np.ndarray, begin: int, found: list[tuple[int, int, int]]) -> list[dict]:
    """Byte places as character places: all bytes but those that continue a character count."""
    last = max(end for _, _, end in found)
    counted = np.concatenate([[0], np.cumsum((data[begin:last] & 0xC0) != 0x80)])
    return [
        {"kind": KINDS[kind], "start": int(counted[start - begin]), "end": int(counted[end - begin])}
        for start, kind, end in found
    ]
