"""Places and running sums over a total order, without one task seeing all rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.storage import extended, partitions, stored


def with_running_sums(df: DataFrame, keys: Sequence[Column], sums: Sequence[str]) -> DataFrame:
    """``df`` with ``__rank`` (from 0, in the order of ``keys``) and, for each column
    ``c`` of ``sums`` (long, never null), ``c_before``: its sum over all earlier rows.

    The rows are range-partitioned by the keys; each task numbers and sums its
    own, and one row per partition carries the totals on. End the keys with a
    unique column: rows that tie on all keys stay in one partition.
    """
    part, place = "__part", "__rank"
    schema = extended(df, ", ".join([f"{part} int", f"{place} long", *(f"`{c}_before` long" for c in sums)]))
    ordered = df.repartitionByRange(partitions(df), *keys).sortWithinPartitions(*keys)
    local = stored(ordered.mapInArrow(_numbered(tuple(sums), schema.names), schema))
    totals = local.groupBy(part).agg(
        F.count("*").alias("__rows"), *(F.sum(c).alias(f"__{c}") for c in sums)
    )
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carried = totals.select(
        part,
        *(F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)).alias(f"__{c}") for c in ("rows", *sums)),
    )
    joined = local.join(F.broadcast(carried), part)
    return joined.select(
        *df.columns,
        (F.col(place) + F.col("__rows")).alias(place),
        *((F.col(f"{c}_before") + F.col(f"__{c}")).alias(f"{c}_before") for c in sums),
    )


def _numbered(sums: tuple[str, ...], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        rows, before = 0, dict.fromkeys(sums, 0)
        for batch in batches:
            n = batch.num_rows
            new = [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(rows, rows + n))]
            for c in sums:
                values = np.asarray(batch.column(c), dtype=np.int64)
                running = np.cumsum(values)
                new.append(pa.array(running - values + before[c]))
                before[c] += int(running[-1]) if n else 0
            rows += n
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    return run
