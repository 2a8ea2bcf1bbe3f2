"""Which live error rows arrive too late for a watermark.

A streaming count with a watermark of ``delay`` drops a row once its window
ended at or before (largest event time seen so far) minus ``delay``. This
operator finds those rows in a stored copy of the feed, which tells how far
the live count may fall short of a full recount.

For each kept row ``r`` (an error code with a readable time) the largest event
time among kept rows that arrived *before* ``r`` is a running maximum in
arrival order. It is computed without putting the feed in one task: the feed
is range-partitioned by arrival into balanced, ordered slices; each slice
computes its own running maximum, and a small table of per-slice maxima
supplies the maximum of all earlier slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.parse import ERROR_CODES, error_events
from logscope.session import checkpoint_root

LATE_COLUMNS = ("seq", "event_time", "code", "window_start", "watermark")


def _seconds(duration: str) -> int:
    number, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(number) * scale


def late_rows(
    feed: DataFrame,
    window: str = "10 seconds",
    delay: str = "1 minute",
    codes=ERROR_CODES,
    order=("received_at", "seq"),
    slices: int | None = None,
) -> DataFrame:
    """Kept rows whose window ends at or before the watermark current at their arrival.

    ``feed`` has ``seq``, the arrival-order columns in ``order`` and
    ``value``. Output: ``seq, event_time, code, window_start, watermark``.
    ``slices`` is the number of arrival-ordered slices; by default one per
    core of the cluster, so every core takes one slice.
    """
    spark = feed.sparkSession
    if slices is None:
        slices = spark.sparkContext.defaultParallelism
    window_s, delay_s = _seconds(window), _seconds(delay)

    kept = error_events(feed, keep=tuple(dict.fromkeys(("seq", *order))), codes=codes).where(
        F.col("event_time").isNotNull()
    )
    sliced = kept.repartitionByRange(slices, *order).withColumn("slice", F.spark_partition_id())
    # Both the in-slice running maximum and the per-slice maxima read these
    # rows; write them once to the shared checkpoint folder so the feed is
    # parsed and range-partitioned a single time.
    checkpoint_root(spark)
    sliced = sliced.checkpoint(eager=True)

    before_in_slice = (
        Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = sliced.withColumn("local_max", F.max("event_time").over(before_in_slice))

    # One row per slice, so this window over all rows stays small.
    slice_max = sliced.groupBy("slice").agg(F.max("event_time").alias("slice_max"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = slice_max.select("slice", F.max("slice_max").over(earlier).alias("earlier_max"))

    seen = local.join(F.broadcast(prefix), "slice").withColumn(
        "seen_max", F.greatest("local_max", "earlier_max")
    )
    secs = F.unix_seconds("event_time")
    start = secs - F.pmod(secs, F.lit(window_s))
    watermark = F.unix_seconds("seen_max") - F.lit(delay_s)
    late = seen.where(F.col("seen_max").isNotNull() & (start + F.lit(window_s) <= watermark))
    return late.select(
        "seq",
        "event_time",
        "code",
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(watermark).alias("watermark"),
    )
