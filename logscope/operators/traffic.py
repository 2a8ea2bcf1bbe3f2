"""Traffic breakdowns: per server host, per client and day, sliding error windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.grammar import floor_to_seconds, utc_date
from logscope.operators.parse import ERROR_CODES, error_events, with_strict_fields

# Host folder of a log file: the last directory of its path.
HOST_OF_PATH = r"([^/]+)/[^/]*$"


def host_of(file_name) -> F.Column:
    """Server host named by the folder a log file lies in (``""`` without a folder)."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(col, HOST_OF_PATH, 1)


def error_rate_by_host(lines: DataFrame, codes=(404, 500), value: str = "value") -> DataFrame:
    """Per server host and UTC hour of event time: valid requests, errors and their share.

    Only valid lines with a readable time count. ``error_rate`` is
    ``errors / requests``. A failing node stands out against its peers.
    """
    parsed = with_strict_fields(lines.select("file_name", value), value)
    timed = F.col("code").isNotNull() & F.col("event_time").isNotNull()
    keyed = parsed.select(
        host_of("file_name").alias("host"),
        floor_to_seconds("event_time", 3600).alias("hour_start"),
        timed.alias("timed"),
        (timed & F.col("code").isin(*codes)).alias("error"),
    )
    per_hour = keyed.groupBy("host", "hour_start").agg(
        F.count_if("timed").alias("requests"), F.count_if("error").alias("errors")
    )
    return per_hour.where(F.col("requests") > 0).withColumn(
        "error_rate", F.col("errors") / F.col("requests")
    )


def bytes_by_client_day(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per client address and UTC day: valid requests, bytes served and requests without a size.

    ``day`` is NULL for lines whose time cannot be read; ``bytes`` sums the
    known sizes (NULL when none is known).
    """
    parsed = with_strict_fields(lines.select(value), value)
    valid = F.col("code").isNotNull()
    keyed = parsed.select(
        "ip", utc_date("event_time").alias("day"), valid.alias("valid"),
        F.when(valid, F.col("size")).alias("size"),
        (valid & F.col("size").isNull()).alias("no_size"),
    )
    per_day = keyed.groupBy("ip", "day").agg(
        F.count_if("valid").alias("requests"),
        F.sum("size").alias("bytes"),
        F.count_if("no_size").alias("unknown_size"),
    )
    return per_day.where(F.col("requests") > 0)


def sliding_error_windows(
    lines: DataFrame, length: str = "1 minute", slide: str = "10 seconds", codes=ERROR_CODES,
    value: str = "value",
) -> DataFrame:
    """404 and 500 counts over windows of ``length`` starting every ``slide`` (epoch-aligned).

    Each error row falls in ``length / slide`` windows, so a burst shows up
    as a run of overlapping windows rather than being cut at a boundary.
    """
    events = error_events(lines, value=value, codes=codes).where(F.col("event_time").isNotNull())
    grouped = events.groupBy(F.window("event_time", length, slide).alias("window"), "code")
    return grouped.agg(F.count(F.lit(1)).alias("count")).select(
        F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"), "code", "count"
    )
