"""Intermediate tables in the shared folder, and counts that size a plan."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logscope.session import fresh_folder


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once as Parquet to the shared folder.

    Later reads survive lost executors without computing ``df`` again, see
    the same rows each time, and give the planner the table's true size.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "tables")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Tables of up to this many short rows are sent to every task.
BROADCAST_ROWS = 1_000_000


def sent(frame: DataFrame) -> DataFrame:
    """A stored table of short rows, sent to every task if it is small; else joined like any table."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def parts_for(rows: int, rows_per_part: int) -> int:
    """Parts of at most about ``rows_per_part`` rows; one for no rows."""
    return max(1, math.ceil(rows / rows_per_part))


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with more ``columns``, given as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
