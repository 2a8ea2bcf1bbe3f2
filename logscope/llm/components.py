"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for each node of ``edges``
    but the smallest of each component, which has no row.

    ``edges`` has columns ``a`` and ``b``, in any direction; edges of a node to
    itself and those with a null are left out. Each round links every node's
    larger neighbours, then its smaller ones, to the smallest of them, until
    nothing changes; the number of rounds grows with the logarithm of the longest
    path. Minima are pre-aggregated, so a node with very many edges is no hot spot.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    links, before = stored(links.distinct()), None
    while True:
        mark = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
        if mark == before or not mark[0]:
            return links.withColumnRenamed("to", "component")
        before = mark
        both = links.union(links.select("to", "node"))
        larger = both.join(_least(both), "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.distinct()
        least = _least(larger)
        smaller = (
            larger.join(least, "node")
            .where("to <> least")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .union(least)
        )
        links = stored(smaller.distinct())


def _least(links: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return links.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
