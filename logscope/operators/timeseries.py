"""Event-time series: error counts per window, traffic per minute, codes per day.

Windows are epoch-aligned tumbling buckets ``[start, start + length)`` in
absolute time, so results do not depend on the session time zone. Only
non-empty buckets produce rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.grammar import floor_to_seconds, utc_date
from logscope.operators.counts import count_valid_by
from logscope.operators.parse import ERROR_CODES, error_events

WINDOW_COLUMNS = ("start_time", "end_time", "code", "count")


def window_counts(events: DataFrame, length: str = "10 seconds", time_col: str = "event_time") -> DataFrame:
    """Rows per ``(window, code)`` of status events with a known time.

    Works on batch and streaming frames; on a stream, put ``withWatermark``
    on ``time_col`` first. Output: ``start_time, end_time, code, count``.
    """
    timed = events.where(F.col(time_col).isNotNull())
    grouped = timed.groupBy(F.window(F.col(time_col), length).alias("window"), F.col("code"))
    return grouped.agg(F.count(F.lit(1)).alias("count")).select(
        F.col("window.start").alias("start_time"),
        F.col("window.end").alias("end_time"),
        "code",
        "count",
    )


def error_window_counts(
    lines: DataFrame, length: str = "10 seconds", codes=ERROR_CODES, value: str = "value"
) -> DataFrame:
    """404 and 500 counts (or ``codes``) per epoch-aligned window, lenient grammar, no lateness limit."""
    return window_counts(error_events(lines, value=value, codes=codes), length)


def spike_windows(window_counts_df: DataFrame, threshold: int) -> DataFrame:
    """Windows whose count reaches ``threshold`` (a positive integer)."""
    if int(threshold) < 1:
        raise ValueError("threshold must be a positive integer")
    return window_counts_df.where(F.col("count") >= F.lit(int(threshold)))


def requests_per_minute(lines: DataFrame, value: str = "value") -> DataFrame:
    """Strictly valid requests per UTC minute of event time (``minute_start, requests``).

    Valid lines without a readable time are left out; minutes without
    requests have no row.
    """
    return count_valid_by(
        lines,
        {"minute_start": floor_to_seconds("event_time", 60)},
        value=value,
        name="requests",
        drop_null_keys=True,
    )


def code_counts_by_day(lines: DataFrame, value: str = "value") -> DataFrame:
    """Strictly valid lines per (UTC day of event time, code); ``day`` is NULL without a readable time."""
    return count_valid_by(
        lines, {"day": utc_date("event_time"), "code": F.col("code")}, value=value
    )
