"""Groups of near-duplicate texts, by min-max hashing.

A text is the set of its runs of ``words`` words. Each hash function gives two
signature values, the set's minimum and its maximum, so half as many functions
are evaluated as with minima alone. Signatures are cut into bands; texts that
agree on a band are candidates, and their full sets decide.

Texts with equal sets are one class from the start. The smallest member of a band
is its hub; each class is compared with the hub that it shares most bands with,
which joins most of a group by one comparison for each class. What then still
lies apart is compared inside tasks, in cells of bounded size: first
by signature, which gives families, then within each family by full sets. Cells
return only which components belong together, so no link is lost and no list of
pairs is written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import components
from logscope.llm.storage import sent, stored
from logscope.llm.words import chunks, constants, mixed, sequence_hashes, words_of

#: 32 bands of 5 values: a pair at similarity 0.8 is missed 3 times in a million.
BANDS, ROWS = 32, 5

#: Bytes that each side of a cell has at most, on average; each row counts as ``ROW`` more.
CELL, ROW = 4_000_000, 8_000

#: Shingles that are matched at a time when sets are compared.
COLUMNS = 4096


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets' intersection has at least ``percent`` %
    of their union. ``component_id`` is the smallest key that can be reached over
    links; the row with that key is ``kept``. A-Z count as a-z. Texts with fewer
    than ``words`` words are one run; texts without words are linked to nothing.
    A row without a key is kept, and nothing is linked to it.
    """
    kind = dict(docs.dtypes)[key]
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    marked = stored(
        texts.mapInArrow(_marks(words), f"doc {kind}, n_shingles long, sum long, mix long, bands array<long>, signature binary")
    )
    filled = marked.where("n_shingles > 0 and doc is not null")
    classes = stored(filled.groupBy("n_shingles", "sum", "mix").agg(F.min("doc").alias("class")))
    members = filled.select(F.col("doc").alias("class"), F.explode("bands").alias("band")).join(
        classes.select("class"), "class", "left_semi"
    )
    # A band that a single class has links nothing.
    hubs = members.groupBy("band").agg(F.min("class").alias("hub"), F.max("class").alias("high")).where("hub <> high")
    shared = stored(members.join(hubs.drop("high"), "band"))
    spokes = shared.where("hub <> class").groupBy("class", "hub").count()
    spokes = spokes.groupBy("class").agg(F.max(F.struct("count", "hub")).alias("most"))
    spokes = stored(spokes.select(F.col("most.hub").alias("a"), F.col("class").alias("b")))
    links = stored(similar(spokes, texts, words, percent))
    groups = components(links)
    placed = shared.select(F.col("band").alias("group"), "class").join(
        groups.withColumnRenamed("node", "class"), "class", "left"
    )
    placed = stored(placed.withColumn("component", F.coalesce("component", "class")))
    signed = filled.select(F.col("doc").alias("class"), F.lit(BANDS * ROWS).alias("bytes"), "signature")
    families = components(_merged(placed, signed, _alike(percent), kind))
    if not families.isEmpty():
        held = placed.select("class", "component").distinct()
        held = held.join(families.toDF("component", "group"), "component", "left")
        held = held.withColumn("group", F.coalesce("group", "component"))  # a family's smallest component names it
        full = texts.select(F.col("doc").alias("class"), F.octet_length("text").alias("bytes"), "text")
        joined = _merged(stored(held), full, _overlapping(words, percent), kind)
        groups = components(groups.toDF("a", "b").union(joined))
    return (
        marked.drop("bands", "signature")
        .join(classes, ["n_shingles", "sum", "mix"], "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select(
            F.col("doc").alias(key),
            "n_shingles",
            F.when(F.col("doc").isNotNull(), F.coalesce("component", "class", "doc")).alias("component_id"),
        )
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )


def similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    kind = dict(pairs.dtypes)["a"]
    ends = sent(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()))
    needed = stored(texts.join(ends, "doc", "left_semi").dropDuplicates(["doc"]))
    with_a = pairs.join(needed.toDF("a", "text_a"), "a")
    both = with_a.join(needed.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text_a"):
                sets = [_shingle_sets(part.column(c), words) for c in ("text_a", "text_b")]
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
                sizes = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64)
                linked = pa.array(100 * common >= percent * (sizes - common))
                yield part.select(["a", "b"]).filter(linked)

    return both.mapInArrow(run, f"a {kind}, b {kind}")


def _merged(members: DataFrame, values: DataFrame, linked: Callable[[pa.Table, pa.Table], np.ndarray], kind: str) -> DataFrame:
    """Pairs of components (``a``, ``b``) that links within a group join.

    ``members`` has ``group``, ``class`` and ``component``; ``values`` has, by
    ``class``, what ``linked`` compares and its ``bytes``. Classes of a group's
    largest component need not meet each other: all others meet the whole group,
    both cut into parts of about ``CELL`` bytes.
    """
    sizes = members.groupBy("group", "component").count()
    split = sizes.groupBy("group").agg(F.max(F.struct("count", "component")).alias("core"), F.count("*").alias("n"))
    split = sent(stored(split.where("n > 1").select("group", F.col("core.component").alias("core"))))
    needed = members.join(split, "group")
    used = sent(stored(needed.select("class").distinct()))
    needed = stored(needed.join(stored(values.join(used, "class", "left_semi")), "class"))
    weight = F.coalesce("bytes", F.lit(0)) + ROW
    parts = lambda total: F.greatest(F.ceil(total / CELL), F.lit(1)).cast("int")
    cuts = needed.groupBy("group").agg(
        parts(F.sum(weight)).alias("rows"),
        parts(F.sum(F.when(F.col("component") != F.col("core"), weight).otherwise(0))).alias("columns"),
    )
    row, column = (F.pmod(F.xxhash64(F.lit(c), "class"), F.col(c)).cast("int") for c in ("rows", "columns"))
    cell = lambda r, c, other: F.struct(r.alias("row"), c.alias("column"), F.lit(other).alias("other"))
    everyone = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: cell(row, c, False))
    others = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: cell(r, column, True))
    cells = F.when(F.col("component") != F.col("core"), F.concat(everyone, others)).otherwise(everyone)
    dealt = needed.join(sent(stored(cuts)), "group").withColumn("cell", F.explode(cells))
    dealt = dealt.select("group", "component", "cell.*", *(c for c in values.columns if c not in ("class", "bytes")))

    def run(table: pa.Table) -> pa.Table:
        names = table.column("component").combine_chunks().dictionary_encode()
        table = table.set_column(table.column_names.index("component"), "component", names.indices)
        left, right = table.filter(pc.invert(table["other"])), table.filter(table["other"])
        pairs = _joined_components(left["component"].to_numpy(), right["component"].to_numpy(), linked(left, right))
        return pa.table([names.dictionary.take(pa.array(side, pa.int32())) for side in pairs], ["a", "b"])

    return dealt.groupBy("group", "row", "column").applyInArrow(run, f"a {kind}, b {kind}")


def _joined_components(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs of components that ``linked`` (left by right) joins, without those that earlier pairs imply."""
    label = np.arange(max(left.max(initial=-1), right.max(initial=-1)) + 1)
    pairs = ([], [])
    for i in np.flatnonzero(linked.any(axis=0)):
        own = label[right[i]]
        for other in np.setdiff1d(label[left[linked[:, i]]], [own]):
            pairs[0].append(int(own))
            pairs[1].append(int(other))
            label[label == other] = own
    return pairs


def _alike(percent: int):
    """Which signatures agree as often as those of similar sets do, but for 1 in a million."""
    n, share = BANDS * ROWS, percent / 100
    least = n * share - 5 * math.sqrt(n * share * (1 - share))

    def linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        values, others = (
            np.frombuffer(b"".join(t["signature"].to_pylist()), np.uint8).reshape(-1, n) for t in (left, right)
        )
        found = np.zeros((len(values), len(others)), bool)
        for i, other in enumerate(others):
            found[:, i] = np.count_nonzero(values == other, axis=1) >= least
        return found

    return linked


def _overlapping(words: int, percent: int):
    """Which texts have similar enough full sets."""

    def linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        sets = [_shingle_sets(t["text"], words) for t in (left, right)]
        if not sets[0] or not sets[1]:
            return np.zeros((len(sets[0]), len(sets[1])), bool)
        items = [np.concatenate(s) for s in sets]
        sizes = [np.array([len(x) for x in s]) for s in sets]
        known = np.intersect1d(*items)
        common = np.zeros((len(sets[0]), len(sets[1])), np.int64)
        owners, places = [], []
        for x, n in zip(items, sizes):
            shared = np.isin(x, known)
            owners.append(np.repeat(np.arange(len(n)), n)[shared])
            places.append(np.searchsorted(known, x[shared]))
        for start in range(0, len(known), COLUMNS):
            held = []
            for owner, place, n in zip(owners, places, sizes):
                here = (place >= start) & (place < start + COLUMNS)
                held.append(np.zeros((len(n), COLUMNS), np.float32))
                held[-1][owner[here], place[here] - start] = 1
            common += (held[0] @ held[1].T).astype(np.int64)
        return (common > 0) & (100 * common >= percent * (sizes[0][:, None] + sizes[1] - common))

    return linked


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words, as sorted hashes."""
    words = words_of(texts, lower=True)
    hashes = words.hashes()
    runs = sequence_hashes(hashes, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            sets.append(sequence_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def _marks(size: int):
    """Size, two sums that tell sets apart, band keys, and a byte of each signature value of each text's set."""
    factors, shifts = constants(BANDS * ROWS // 2, 40), constants(BANDS * ROWS // 2, 41)
    weights = constants(BANDS * ROWS, 42).reshape(BANDS, ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets = _shingle_sets(part.column("text"), size)
                sizes = np.array([len(s) for s in sets])
                filled = np.flatnonzero(sizes)
                sums = np.zeros((2, len(sets)), np.uint64)
                bands, counts = np.zeros(0, np.uint64), np.where(sizes > 0, BANDS, 0)
                signatures = np.full(len(sets), b"", object)
                if len(filled):
                    items = np.concatenate(sets)
                    first = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                    sums[0, filled] = np.add.reduceat(items, first)
                    sums[1, filled] = np.add.reduceat(mixed(items), first)
                    values = _signatures(items, first, factors, shifts)
                    bands = mixed((values.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64)).reshape(-1)
                    signatures[filled] = [v.tobytes() for v in values.astype(np.uint8)]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(bands.view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(sizes.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums), lists, pa.array(signatures, pa.binary())],
                    ["doc", "n_shingles", "sum", "mix", "bands", "signature"],
                )

    return run


def _signatures(items: np.ndarray, first: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Minima and maxima of each set under each hash; sets lie on end in ``items`` and begin at ``first``."""
    half = len(factors)
    values = np.empty((len(first), 2 * half), np.uint64)
    for i, (factor, shift) in enumerate(zip(factors, shifts)):
        hashed = items * factor + shift
        values[:, i] = np.minimum.reduceat(hashed, first)
        values[:, half + i] = np.maximum.reduceat(hashed, first)
    return mixed(values)
