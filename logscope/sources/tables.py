"""Readers for the stored log, the live feed and the status lookup.

Paths may be any Hadoop URI (``hdfs://``, ``s3a://``, ``file:``). Readers are
lazy and project only the columns the caller asks for, so Parquet scans read
nothing more than they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG = "access_log"
LIVE_LOG = "live_log"
STATUS_LABELS = "status_labels"

# Column types of the three tables.
ACCESS_LOG_SCHEMA = "file_name string, line_no bigint, value string"
LIVE_LOG_SCHEMA = "seq bigint, received_at timestamp, value string"
STATUS_LABELS_SCHEMA = "code bigint, description string"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Stored server log: ``file_name, line_no, value`` (one row per line)."""
    return spark.read.parquet(path).select("file_name", "line_no", "value")


def read_live_log(spark: SparkSession, path: str) -> DataFrame:
    """Lines received from the live feed: ``seq, received_at, value``."""
    return spark.read.parquet(path).select("seq", "received_at", "value")


def read_status_labels(spark: SparkSession, path: str) -> DataFrame:
    """Status-code lookup: ``code, description`` (description may be NULL)."""
    return spark.read.parquet(path).select("code", "description")


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text log (file, directory or glob), one row per line: ``file_name, value``.

    This is how a raw server log on HDFS or object storage enters the reports;
    the strict and lenient parsers only need ``value``.
    """
    from pyspark.sql import functions as F

    return spark.read.text(path).select(F.input_file_name().alias("file_name"), "value")
