"""Counting operators over strictly valid lines.

Counts are hash aggregates with a partial (map-side) step, so even a key that
holds a third of all lines, such as an uptime probe's address, is reduced to
one row per task before the shuffle. Lines are parsed once: every line is
grouped, the aggregate counts only valid ones, and groups left at zero are
dropped afterwards, which is cheaper than a filter that Spark would push
down and that would parse every valid line twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.grammar import is_strict_valid
from logscope.operators.parse import with_strict_fields

_VALID = "__valid"


def total_requests(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row, ``total bigint``: the number of strictly valid lines (0 if none)."""
    return lines.agg(F.count_if(is_strict_valid(F.col(value))).alias("total"))


def count_valid_by(
    lines: DataFrame,
    keys: Mapping[str, Column] | list[str] | tuple[str, ...],
    value: str = "value",
    name: str = "count",
    drop_null_keys: bool = False,
) -> DataFrame:
    """Number of strictly valid lines per key.

    ``keys`` are names of parsed fields (``ip``, ``code``, ``method`` ...) or a
    mapping from output name to an expression over the parsed fields, e.g.
    ``{"day": utc_date("event_time")}``. With ``drop_null_keys`` valid lines
    whose key is NULL are left out too.

    Every line is grouped; the aggregate counts only the lines that qualify
    and groups left at zero (rejected lines) are dropped afterwards. A filter
    on the aggregate's result stays there, while a filter on the keys would
    be pushed down to the scan and parse each line a second time.
    """
    if not isinstance(keys, Mapping):
        keys = {k: F.col(k) for k in keys}
    parsed = with_strict_fields(lines.select(value), value)
    keyed = parsed.select(*[expr.alias(k) for k, expr in keys.items()], F.col("code").isNotNull().alias(_VALID))
    counted = F.col(_VALID)
    if drop_null_keys:
        for k in keys:
            counted = counted & F.col(k).isNotNull()
    counts = keyed.groupBy(*keys).agg(F.count_if(counted).alias(name))
    return counts.where(F.col(name) > 0)


def top_k(counts: DataFrame, key: str, k: int = 10, count_col: str = "count") -> DataFrame:
    """The ``k`` rows with the largest counts, ties broken by key ascending.

    String keys compare by code point, so the cut-off is deterministic. Spark
    plans this as a per-task top-k merged at the end (no global sort).
    """
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)


def top_k_per_group(
    counts: DataFrame, group: str, key: str, k: int = 10, count_col: str = "count", buckets: int = 64
) -> DataFrame:
    """The ``k`` largest counts of every ``group``, ties by key ascending, with a ``rank`` column.

    Two levels keep a dominant group (one busy day) from landing in one task:
    keys are first split into ``buckets`` by hash, the top ``k`` of each
    (group, bucket) is kept, and only those ``buckets * k`` candidates per
    group are ranked again. The result is exact: a key in a group's top ``k``
    is also in the top ``k`` of its own bucket.
    """
    order = [F.col(count_col).desc(), F.col(key).asc()]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = Window.partitionBy(group, "__bucket").orderBy(*order)
    candidates = (
        counts.withColumn("__bucket", bucket)
        .withColumn("__local_rank", F.row_number().over(local))
        .where(F.col("__local_rank") <= k)
    )
    final = Window.partitionBy(group).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.drop("__bucket", "__local_rank")
