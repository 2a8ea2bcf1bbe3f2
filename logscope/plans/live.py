"""Streaming jobs run over a recorded feed.

Each job replays a stored table into a file stream in its recorded order: the live
feed by arrival (``received_at``, then ``seq``), the stored log by file and line. One
query runs through the whole table in a fixed number of micro-batches
(``availableNow``), so late lines meet a watermark as they would on the live feed.

All inputs, checkpoints and results live in a new folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.session import fresh_folder
from logscope.sinks import read_upserted
from logscope.sources.replay import MICRO_BATCHES, Recording
from logscope.sources.tables import (
    ACCESS_LOG,
    LIVE_LOG,
    LIVE_LOG_SCHEMA,
    read_access_log,
    read_live_log,
    table_path,
)
from logscope.streaming.error_windows import WINDOW_SCHEMA, start_error_windows
from logscope.streaming.quarantine import start_quarantine
from logscope.streaming.running_reports import REPORT_SCHEMA, read_top, start_status_counts, start_top_ips
from logscope.streaming.stalled_payments import read_stalled, start_stalled_payments


def _live_feed(spark: SparkSession, tables_dir: str, name: str, micro_batches: int) -> Recording:
    live = read_live_log(spark, table_path(tables_dir, LIVE_LOG))
    return Recording(live, ["received_at", "seq"], fresh_folder(spark, name), micro_batches)


def error_windows_stream(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """Live 404/500 counts per 10-second window with one minute of lateness, upserted.

    Starts from an empty target and checkpoint; returns the final table.
    """
    feed = _live_feed(spark, tables_dir, "error_windows_stream", micro_batches)
    return _error_windows(feed, [1.0])


def error_windows_restart(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """The live error count run as two jobs: the second resumes from the first's checkpoint.

    The first job starts from scratch and handles the first half of the feed;
    the second keeps the target and the checkpoint and handles the rest.
    """
    feed = _live_feed(spark, tables_dir, "error_windows_restart", micro_batches)
    return _error_windows(feed, [0.5, 1.0])


def error_windows_replay(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """The live error count over the stored log fed in (file, line) order."""
    log = read_access_log(spark, table_path(tables_dir, ACCESS_LOG))
    return _error_windows(Recording(log, ["file_name", "line_no"], fresh_folder(spark, "error_windows_replay"), micro_batches), [1.0])


def _error_windows(feed: Recording, shares: list[float]) -> DataFrame:
    """The error count over the feed, with a new query for each share of what is still waiting."""
    target, checkpoint = f"{feed.folder}/stream_errors", f"{feed.folder}/checkpoint"
    for i, share in enumerate(shares):
        feed.release(share)
        start_error_windows(feed.stream(), target, checkpoint, reset=i == 0, once=True).awaitTermination()
    return read_upserted(feed.spark, target, WINDOW_SCHEMA)


def status_counts_stream(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """Running count, label and share of each status over the live feed; final report."""
    feed = _live_feed(spark, tables_dir, "status_counts_stream", micro_batches)
    feed.release()
    target = f"{feed.folder}/stream_http_codes"
    start_status_counts(feed.stream(), target, f"{feed.folder}/checkpoint", reset=True, once=True).awaitTermination()
    return spark.read.schema(REPORT_SCHEMA).parquet(target)


def top_ips_stream(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """Running top ten client addresses over the live feed; the final top ten."""
    feed = _live_feed(spark, tables_dir, "top_ips_stream", micro_batches)
    feed.release()
    target = f"{feed.folder}/stream_top_ips"
    # One counter per client, which grows with the traffic.
    counters = spark.sparkContext.defaultParallelism
    start_top_ips(
        feed.stream(), target, f"{feed.folder}/checkpoint", reset=True, once=True, state_partitions=counters
    ).awaitTermination()
    return read_top(spark, target)


def malformed_stream_quarantine(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """Live lines failing the strict grammar, appended exactly once to a quarantine table."""
    feed = _live_feed(spark, tables_dir, "malformed_stream_quarantine", micro_batches)
    feed.release()
    target = f"{feed.folder}/quarantine"
    start_quarantine(feed.stream(), target, f"{feed.folder}/checkpoint", once=True).awaitTermination()
    return spark.read.schema(LIVE_LOG_SCHEMA).parquet(target)


def stalled_payments(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """Live visitors who reached payment but got no order confirmation within 30 minutes; the final list."""
    feed = _live_feed(spark, tables_dir, "stalled_payments", micro_batches)
    feed.release()
    target = f"{feed.folder}/payments"
    start_stalled_payments(feed.stream(), target, f"{feed.folder}/checkpoint", once=True).awaitTermination()
    return read_stalled(spark, target)
