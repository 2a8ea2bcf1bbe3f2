"""Benchmark passages in a corpus, by SimHash of item-sized windows.

A window has as many words as a benchmark item, and both are weighted sets of
five-word shingles. A document shorter than the item is a single window. Shingles that
no item has can't make two sets more alike, so a window is its shingles known from
items, and only windows with enough of them get a SimHash fingerprint.

Fingerprints are cut into blocks. Two within the radius differ in at most ``FLIPS`` bits
of some block, so items are listed under every block value that near to their own and
an equi-join finds all of them. The exact weighted similarity decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.storage import sent, stored
from logscope.operators.parse import computed_once

SHINGLE = 5

#: 20 blocks of 12 bits, each searched within 2 bits, find every pair within 59 of 240
#: bits. At similarity 0.8 the distance is 36 on average with a deviation of 5.6, so 2 in
#: 100,000 such pairs lie beyond; more similar ones lie closer.
BLOCKS, BLOCK_BITS, FLIPS = 20, 12, 2
RADIUS = BLOCKS * (FLIPS + 1) - 1


def with_runs(frame: DataFrame, text: str) -> DataFrame:
    """``frame`` with ``runs`` in place of ``text``: hashes of its runs of five words, in order.

    Words are runs of letters and digits in lower case. Null if there are fewer
    than five.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = computed_once(frame, __words=F.transform(words, lambda w: F.xxhash64(w))).drop(text)
    last = F.size("__words") - SHINGLE
    run = lambda i: F.xxhash64(*(F.get("__words", i + k) for k in range(SHINGLE)))
    runs = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run))
    return computed_once(hashed, runs=runs).drop("__words")


def find_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item that it holds: ``key``, ``item``, ``start``, ``similarity``.

    ``start`` is the first word of the most similar window (the earliest of equals),
    counted from 0; windows begin where a shingle of an item does, or end with the
    document. Similarity is that of weighted sets: the shingles' smaller counts over their
    larger ones. A document shorter than the item is compared as a whole. Items and
    documents of under five words, null texts and rows without a key match nothing.
    """
    tests = items.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), F.col(text).alias("text"))
    tests = with_runs(tests, "text").where("runs is not null").withColumn("size", F.size("runs"))
    tests = stored(tests.withColumn("print", fingerprint(F.col("runs"))))
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    windows = stored(_windows(with_runs(texts, "text"), tests, similarity).withColumn("print", fingerprint(F.col("runs"))))
    pairs = candidates(windows, tests)
    common = common_count(F.col("runs"), F.col("item_runs"))
    compared = (
        pairs.join(windows.drop("print"), ["doc", "size", "start"])
        .join(tests.select("item", "size", F.col("runs").alias("item_runs")), ["item", "size"])
        .withColumn("common", common)
        .withColumn("similarity", F.col("common") / (F.col("length") + F.col("size") - F.col("common")))
        .where(F.col("similarity") >= similarity)
    )
    best = compared.groupBy("doc", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
    return best.select(
        F.col("doc").alias(key), F.col("item").alias(item), (-F.col("best.start")).alias("start"), "best.similarity"
    )


def _windows(texts: DataFrame, tests: DataFrame, similarity: float) -> DataFrame:
    """Windows that could be similar enough to an item: ``doc, size, start, length`` and the known ``runs`` in them."""
    seeds = sent(stored(tests.select(F.explode("runs").alias("run"), "size").distinct()))
    places = texts.select("doc", F.size("runs").alias("total"), F.posexplode("runs").alias("place", "run"))
    hits = places.join(seeds, "run").groupBy("doc", "size", "total").agg(
        F.array_sort(F.collect_set(F.struct("place", "run"))).alias("hits")
    )
    # Of two sets of equal size, this share must be common; of a shorter document and an item, less.
    share = F.when(F.col("total") < F.col("size"), similarity).otherwise(2 * similarity / (1 + similarity))
    sized = hits.withColumn("least", F.ceil(F.col("size") * share - 1e-6).cast("int"))
    sized = sized.withColumn("last", F.greatest(F.col("total") - F.col("size"), F.lit(0)))
    # A hit begins a window if enough hits, itself included, lie within the window's size.
    enough = lambda hit, i: F.get("hits", i + F.col("least") - 1)["place"] - hit["place"] < F.col("size")
    starts = F.transform(F.filter("hits", enough), lambda hit: F.least(hit["place"], F.col("last")))
    begun = sized.withColumn("start", F.explode(F.array_distinct(starts)))
    inside = F.filter("hits", lambda h: (h["place"] >= F.col("start")) & (h["place"] < F.col("start") + F.col("size")))
    return begun.select("doc", "size", "start", F.least("size", "total").alias("length"), inside["run"].alias("runs"))


def candidates(windows: DataFrame, tests: DataFrame) -> DataFrame:
    """``doc, size, start, item`` of all windows and items of one size whose ``print`` lies within the radius, once each."""
    masks = [sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(BLOCK_BITS), n)]
    near = tests.select("item", "size", F.posexplode("print").alias("block", "value"))
    flipped = F.transform(F.array(*map(F.lit, masks)), lambda mask: F.col("value").bitwiseXOR(mask))
    near = near.withColumn("value", F.explode(flipped))
    blocks = windows.select("doc", "size", "start", "print", F.posexplode("print").alias("block", "value"))
    apart = F.zip_with("print", "item_print", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    known = tests.select("item", "size", F.col("print").alias("item_print"))
    met = blocks.join(sent(stored(near)), ["size", "block", "value"]).join(known, ["item", "size"]).withColumn("apart", apart)
    # A pair meets in each block that is near enough; the first of them counts.
    first = F.array_position(F.transform("apart", lambda d: d <= FLIPS), True) == F.col("block") + 1
    within = F.aggregate("apart", F.lit(0), lambda n, d: n + d) <= RADIUS
    return met.where(first & within).select("doc", "size", "start", "item")


def fingerprint(runs: Column) -> Column:
    """SimHash as a list of blocks: a bit is set if the shingles' votes on it, repeats counted, add up to more than 0.

    Votes are evenly spread numbers instead of signs, so small sets have no ties.
    """

    def bit(b: Column) -> Column:
        votes = F.aggregate(runs, F.lit(0).cast("long"), lambda n, h: n + F.shiftright(F.xxhash64(h, b), 24))
        return F.when(votes > 0, 1).otherwise(0)

    def block(k: Column) -> Column:
        return F.aggregate(F.sequence(k * BLOCK_BITS, k * BLOCK_BITS + BLOCK_BITS - 1), F.lit(0), lambda p, b: p * 2 + bit(b))

    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), block)


def common_count(a: Column, b: Column) -> Column:
    """Shingles that two lists share, repeats counted as often as both have them."""
    count = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    return F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
