"""Approximate top clients for logs too large to count every address exactly.

Spark's ``approx_top_k`` aggregate keeps a frequent-items sketch of bounded
size per task and part of the addresses, and merges each part's sketches, so neither the number of distinct
addresses nor a single very hot address can overload a task or the shuffle:
the whole aggregation moves a few sketches, not one row per address.

With ``max_items_tracked = m`` the sketch's map has ``M`` slots (the power of
two at or above ``m``) and every estimate is within ``3.5 * N / M`` of the
true count, ``N`` being the number of counted lines. The default, 10,000
items, bounds the error by about 0.0002 N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.parse import with_strict_fields


def approx_top_values(
    df: DataFrame, key: str, k: int = 10, max_items_tracked: int = 10000
) -> DataFrame:
    """Approximate ``k`` most frequent non-null values of ``key``: ``<key>, count``.

    Rows are ordered by estimated count descending, then key ascending. The
    sketch is asked for twice as many items as returned, so near-ties at the
    cut-off are settled by the same key order as an exact report.
    """
    wanted, parts = 2 * k, max(16, k)
    # Each value has one part, so parts are sketched and merged apart from each other.
    # NULL keys are skipped inside the aggregate (a FILTER clause), not by a
    # filter that Spark would push down and evaluate separately.
    sketches = df.groupBy(F.pmod(F.xxhash64(key), F.lit(parts)).alias("part")).agg(
        F.expr(
            f"approx_top_k(`{key}`, {wanted}, {int(max_items_tracked)}) FILTER (WHERE `{key}` IS NOT NULL)"
        ).alias("top"),
        F.min(key).alias("low"),
        F.max(key).alias("high"),
    )
    # A sketch leaves out values rarer than its error; where all are, some stand in with the one row they surely have.
    item = lambda value, count: F.struct(value.alias(key), count.cast("long").alias("count"))
    found = F.transform("top", lambda t: item(t["item"], t["count"]))
    rare = F.array(*(item(F.col(c), F.lit(1)) for c in ("low", "high")))
    items = sketches.select(F.explode(F.concat(found, rare)).alias("t")).select("t.*").where(F.col(key).isNotNull())
    return items.groupBy(key).agg(F.max("count").alias("count")).orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)


def approx_top_ips(lines: DataFrame, k: int = 10, max_items_tracked: int = 10000, value: str = "value") -> DataFrame:
    """Approximate top ``k`` client addresses among strictly valid lines: ``ip, count``."""
    parsed = with_strict_fields(lines.select(value), value).select("ip")
    return approx_top_values(parsed, "ip", k, max_items_tracked)
