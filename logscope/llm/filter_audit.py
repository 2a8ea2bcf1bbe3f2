"""What each quality filter removes, in every order that the filters can run in.

A document goes at the first filter that it fails, so the order decides which
filter gets the credit. Documents that fail the same filters behave alike: they
are counted together before anything else, and a part of the corpus comes down to
at most ``2 ** filters`` counts.

For those counts, a matrix tells which filters each group fails (0, or infinity
where it passes) and another the position of each filter in each order. Their
min-plus product is the step at which each group goes in each order. The counts
scattered to these steps give all figures.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_copies(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with ``copy``: whether a row with a smaller ``key`` has the same ``value``.

    Rows without a key or a value are no copies and have none. A column already called
    ``copy`` is replaced.
    """
    rows = rows.drop("copy")
    least = rows.groupBy(value).agg(F.min(key).alias(key)).withColumn("__first", F.lit(True))
    # Joined by both: no row shares its key and value with a large group.
    joined = rows.join(least, [key, value], "left")
    copy = F.col("__first").isNull() & F.col(key).isNotNull() & F.col(value).isNotNull()
    return joined.select(*rows.columns, copy.alias("copy"))


def audit(rows: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """Figures for each ``part``, ``filter_order`` and ``step`` (from 1).

    ``filters`` are boolean columns of ``rows``, true where a document fails; null
    counts as passed. The order is given by their names, joined. At each step:

    - ``removed``: documents that go here; ``kept``: those left after it
    - ``redundant``: documents that fail this step's filter but went earlier
    - ``unique_fails``: documents that fail this filter and no other
    - ``<mark>_lost``: removed documents for which the boolean column ``mark`` is true
    - ``shapley``: what the filter removes in all orders together; divided by their
      number, its fair share of all removals

    There are as many orders as permutations, so keep to seven filters or fewer. No
    rows give no figures.
    """
    bits = [F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)]
    counts = (
        rows.select(F.col(part).alias("part"), sum(bits, F.lit(0)).alias("failed"), *marks)
        .groupBy("part", "failed")
        .agg(F.count("*").alias("all"), *(F.count_if(m).alias(m) for m in marks))
    )
    kind = counts.schema["part"].dataType.simpleString()
    figures = ["kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in marks), "shapley"]
    schema = f"part {kind}, filter_order string, step int, " + ", ".join(f"`{f}` long" for f in figures)
    names = ["part", "filter_order", "step", *figures]

    def run(table: pa.Table) -> pa.Table:
        weights = np.stack([table[c].to_numpy() for c in ("all", *marks)], axis=1)
        orders, columns = figures_of(table["failed"].to_numpy(), weights, len(filters))
        steps = len(filters)
        texts = np.repeat(["".join(filters[f] for f in order) for order in orders], steps)
        parts = table["part"].combine_chunks().take(pa.array(np.zeros(len(texts), np.int64)))
        step = np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))
        return pa.table([parts, pa.array(texts), pa.array(step), *(pa.array(c.reshape(-1)) for c in columns)], names)

    return counts.groupBy("part").applyInArrow(run, schema)


def figures_of(failed: np.ndarray, weights: np.ndarray, filters: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """All orders, and for each figure a matrix of orders by steps.

    Group ``i`` fails the filters whose bits ``failed[i]`` has; its row of
    ``weights`` starts with its size, and each further column is lost with it.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1)
    fails = (failed[:, None] >> np.arange(filters)) & 1 == 1
    passed = np.where(fails, 0, filters)
    removal = np.minimum((passed[:, None, :] + position[None]).min(axis=2), filters)  # groups x orders
    lost = np.zeros((len(orders), filters + 1, weights.shape[1]), np.int64)
    np.add.at(lost, (np.arange(len(orders)), removal), weights[:, None, :])
    removed = lost[:, :filters, 0]
    kept = weights[:, 0].sum() - removed.cumsum(axis=1)
    size = weights[:, 0]
    failing = (size[:, None] * fails).sum(axis=0)
    only = (size[:, None] * (fails & (fails.sum(axis=1) == 1)[:, None])).sum(axis=0)
    shapley = np.zeros(filters, np.int64)
    np.add.at(shapley, orders, removed)
    marks = [lost[:, :filters, i] for i in range(1, weights.shape[1])]
    return orders, [kept, removed, failing[orders] - removed, only[orders], *marks, shapley[orders]]
