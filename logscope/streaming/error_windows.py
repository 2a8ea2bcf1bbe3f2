"""Live 404/500 counts per event-time window, upserted into a keyed result table.

The stream keeps one counter per (window, code) in Spark's state store and
tolerates ``lateness`` of disorder: a row is dropped only once its window
ended before the watermark (largest event time seen, minus ``lateness``) of
the previous micro-batch, and the window's state is evicted at that point.
Each micro-batch emits the windows it changed with their *cumulative* count
(update mode), so the sink must replace rows by key rather than append them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logscope.operators.parse import ERROR_CODES, error_events
from logscope.operators.timeseries import window_counts
from logscope.sinks import VersionedTable, reset_upserted, upsert
from logscope.streaming.checkpoints import checkpoint_location
from logscope.streaming.runner import start_stream

WINDOW_KEYS = ("start_time", "end_time", "code")
# The state holds only the windows the watermark keeps open (a few per code),
# and rows are pre-aggregated per task before they reach it, so a few state
# partitions serve any input volume.
WINDOW_STATE_PARTITIONS = 2
WINDOW_SCHEMA = StructType(
    [
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("code", StringType()),
        StructField("count", LongType()),
    ]
)


def error_window_stream(
    lines: DataFrame,
    window: str = "10 seconds",
    lateness: str = "1 minute",
    codes=ERROR_CODES,
    value: str = "value",
) -> DataFrame:
    """Watermarked count of lenient 404/500 events per (window, code).

    Only error rows reach the watermark, so quiet periods keep windows open.
    Works on a batch frame too, where it counts every row.
    """
    events = error_events(lines, value=value, codes=codes).where(F.col("event_time").isNotNull())
    return window_counts(events.withWatermark("event_time", lateness), window)


def upsert_each_batch(
    target: str | None, fmt: str = "parquet", options: dict | None = None, show: bool = False
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer: skips empty batches, shows and upserts the rest by window key."""
    tables: list[VersionedTable] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            ordered = batch.orderBy(F.col("start_time").asc(), F.col("code").asc())
            if show:
                ordered.show(max(1, ordered.count()), truncate=False)
            if fmt != "parquet":
                upsert(ordered, target, WINDOW_KEYS, fmt, options)
                return
            # Files are split by hour, so the order of a batch would be lost on the way.
            if not tables:
                tables.append(VersionedTable(batch.sparkSession, target, WINDOW_SCHEMA))
            upsert(batch, target, WINDOW_KEYS, table=tables[0])
        finally:
            batch.unpersist()

    return write


def start_error_windows(
    lines: DataFrame,
    target: str | None,
    checkpoint_base: str,
    window: str = "10 seconds",
    lateness: str = "1 minute",
    codes=ERROR_CODES,
    fmt: str = "parquet",
    options: dict | None = None,
    reset: bool = False,
    once: bool = False,
    show: bool = False,
    state_partitions: int | None = WINDOW_STATE_PARTITIONS,
) -> StreamingQuery:
    """Starts the live error count over a streaming frame of log lines.

    ``reset=True`` empties the target and starts a new checkpoint generation
    together; otherwise the stream resumes from its newest checkpoint and
    keeps the target. ``once=True`` processes what is available and stops.
    """
    spark = lines.sparkSession
    if reset:
        reset_upserted(spark, WINDOW_SCHEMA, target, fmt, options)
    counts = error_window_stream(lines, window, lateness, codes)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert_each_batch(target, fmt, options, show))
        .option("checkpointLocation", checkpoint_location(spark, checkpoint_base, reset))
    )
    return start_stream(writer, once=once, state_partitions=state_partitions, spark=spark)
