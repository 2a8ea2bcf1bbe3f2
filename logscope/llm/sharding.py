"""Shards along a Hilbert curve through a corpus's metadata.

Each row becomes a cell in a grid of metadata dimensions. The Hilbert curve
visits all cells so that neighbours on the curve are neighbours in every
dimension; cutting the curve into equal runs gives shards that each cover a
small box of the grid, so readers can skip most files whichever dimension they
filter on.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.order import with_running_sums
#: Bits per dimension.
BITS = 8


def size_step(size: Column) -> Column:
    """Grid step of a size: eight steps per doubling, so 2**BITS steps reach 2**32."""
    steps = F.floor(F.log2(F.greatest(size, F.lit(1))) * 8)
    return F.least(steps, F.lit(2**BITS - 1)).cast("int")


def label_step(label: Column) -> Column:
    """Grid step of a label, the same wherever the label occurs; null is a label too."""
    return F.pmod(F.xxhash64(F.coalesce(label.cast("string"), F.lit("\0"))), F.lit(2**BITS)).cast("int")


def curve_index(steps: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``steps`` (rows x dimensions).

    Works from the coarsest bit to the finest: each level's orthant is
    reflected or has its axes exchanged so that the curve enters and leaves at
    neighbouring corners; the Gray code of the orthants then gives the index.
    """
    x = steps.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for d in range(dims):
            high = (x[d] & bit) > 0
            exchanged = np.where(high, 0, (x[0] ^ x[d]) & lower)
            x[0] ^= np.where(high, lower, exchanged)
            x[d] ^= exchanged
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> level) & 1)
    return index


def along_curve(dims: Sequence[Column]) -> Column:
    """Hilbert index of a row whose grid steps are ``dims`` (ints below 2**BITS)."""

    @F.pandas_udf("long")
    def index(*steps: pd.Series) -> pd.Series:
        return pd.Series(curve_index(np.stack([s.to_numpy() for s in steps], axis=1)))

    return index(*dims)


def shard(docs: DataFrame, dims: Sequence[Column], key: str, shards: int) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 in each shard).

    Row counts of any two shards differ by one at most. Rows in the same cell
    are ordered by a hash of ``key``, then ``key``; rows equal in that too may
    take each other's slots. Columns of ``docs`` that are already called ``shard`` or
    ``slot`` are replaced. ``docs`` should hold only what must travel through
    the sort: join texts back by the key.
    """
    curve = "__curve"
    placed = docs.withColumn(curve, along_curve(dims)).drop("shard", "slot")
    ranked = with_running_sums(placed, [F.col(curve), F.xxhash64(key), F.col(key)], [])
    total = ranked.count()
    shard_of = F.expr(f"__rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(__shard * {total} + {shards - 1}) div {shards}")
    return (
        ranked.withColumn("__shard", shard_of)
        .withColumn("slot", F.col("__rank") - first)
        .withColumn("shard", F.col("__shard").cast("int"))
        .drop("__shard", "__rank", curve)
    )
