"""Client sessions: runs of requests with no pause longer than a gap.

Sessions are sequential per client, and one client (an uptime probe, a
crawler) can hold a large share of all requests, so a window partitioned by
client alone would put that client in one task. Instead:

1. identical (client, second) hits are counted together first;
2. hits are range-partitioned by (client, time) into balanced slices, so a
   hot client is spread over many consecutive slices;
3. inside each slice the previous hit of the same client gives the pause;
4. a small table with one row per (slice, client) carries, across slices,
   the client's last hit time and latest session start;
5. each hit's session is named by its start time, and sessions are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.parse import with_strict_fields
from logscope.session import checkpoint_root

SESSION_COLUMNS = ("ip", "session_start", "session_end", "requests")


def client_sessions(
    lines: DataFrame, gap_seconds: int = 1800, slices: int | None = None, value: str = "value"
) -> DataFrame:
    """One row per client session among valid lines with a readable time.

    A session ends when the client pauses for more than ``gap_seconds``.
    Output: ``ip, session_start, session_end`` (first and last request) and
    ``requests`` (valid lines in it, repeated lines included).
    """
    spark = lines.sparkSession
    if slices is None:
        slices = spark.sparkContext.defaultParallelism
    parsed = with_strict_fields(lines.select(value), value)
    timed = F.col("code").isNotNull() & F.col("event_time").isNotNull()
    hits = (
        parsed.select("ip", F.unix_seconds("event_time").alias("t"), timed.alias("ok"))
        .groupBy("ip", "t")
        .agg(F.count_if("ok").alias("n"))
        .where(F.col("n") > 0)
    )
    sliced = hits.repartitionByRange(slices, "ip", "t").withColumn("slice", F.spark_partition_id())
    # Read by the in-slice window and by the per-slice table: materialise once.
    checkpoint_root(spark)
    sliced = sliced.checkpoint(eager=True)

    gap = F.lit(gap_seconds)
    in_slice = Window.partitionBy("slice", "ip").orderBy("t")
    up_to_here = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Starts visible inside the slice: a pause longer than the gap since the
    # previous hit of the same client in the same slice.
    with_prev = sliced.withColumn("prev_t", F.lag("t").over(in_slice))
    inner_start = F.when(F.col("prev_t").isNotNull() & (F.col("t") - F.col("prev_t") > gap), F.col("t"))
    local = with_prev.withColumn("inner_start", F.max(inner_start).over(up_to_here))

    # One row per (slice, client): whether its first hit starts a session
    # depends on the client's last hit in earlier slices.
    by_slice = Window.partitionBy("ip").orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    per_slice = local.groupBy("slice", "ip").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("inner_start").alias("last_inner")
    )
    carried_t = F.lag("last_t").over(by_slice)
    first_starts = carried_t.isNull() | (F.col("first_t") - carried_t > gap)
    latest = per_slice.withColumn("first_start", F.when(first_starts, F.col("first_t"))).withColumn(
        "latest_start", F.coalesce("last_inner", "first_start")
    )
    carried = latest.select(
        "slice", "ip", "first_start", F.max("latest_start").over(earlier).alias("carried_start")
    )

    named = local.join(carried, ["slice", "ip"]).withColumn(
        "session_t", F.coalesce("inner_start", "first_start", "carried_start")
    )
    sessions = named.groupBy("ip", "session_t").agg(
        F.max("t").alias("end_t"), F.sum("n").alias("requests")
    )
    return sessions.select(
        "ip",
        F.timestamp_seconds("session_t").alias("session_start"),
        F.timestamp_seconds("end_t").alias("session_end"),
        "requests",
    )
