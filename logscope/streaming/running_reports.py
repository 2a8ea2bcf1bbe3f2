"""Running reports over the live feed, rewritten after every micro-batch.

Both keep their counters in Spark's state store, so each micro-batch only
reads the new lines. The status report has at most one counter per
three-digit code, so it emits all of them each time (complete mode) and
recomputes labels and shares from that small table. The top-client report has
one counter per address, which grows with the traffic; it emits only the
addresses a micro-batch changed (update mode). Counts only grow, so the new
top ``k`` is always among the previous top ``k`` and the changed addresses:
an unchanged address outside the old top ``k`` still trails all of its
members. The sink therefore merges at most ``k`` stored rows with the batch, and
switches to the new top ``k`` in one step, as the next batch builds on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from logscope.functions.labels import default_labels
from logscope.functions.literals import literal_rows
from logscope.operators.counts import top_k
from logscope.operators.parse import with_strict_fields
from logscope.operators.reports import status_report
from logscope.sinks import VersionedTable, overwrite
from logscope.sinks import reset as emptied
from logscope.streaming.checkpoints import checkpoint_location
from logscope.streaming.runner import start_stream

TOP_SCHEMA = StructType([StructField("ip", StringType()), StructField("count", LongType())])
REPORT_SCHEMA = StructType(
    [
        StructField("code", IntegerType()),
        StructField("count", LongType()),
        StructField("description", StringType()),
        StructField("frequence", DoubleType()),
    ]
)
# One counter per three-digit status code at most.
STATUS_STATE_PARTITIONS = 2


def _valid(lines: DataFrame, value: str = "value") -> DataFrame:
    return with_strict_fields(lines.select(value), value).where(F.col("code").isNotNull())


def status_count_stream(lines: DataFrame, value: str = "value") -> DataFrame:
    """Running count per status code of strictly valid lines."""
    return _valid(lines, value).groupBy("code").agg(F.count(F.lit(1)).alias("count"))


def ip_count_stream(lines: DataFrame, value: str = "value") -> DataFrame:
    """Running count per client address of strictly valid lines."""
    return _valid(lines, value).groupBy("ip").agg(F.count(F.lit(1)).alias("count"))


def replace_with_report(
    target: str | None, labels: DataFrame | None = None, fmt: str = "parquet", options: dict | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that replaces the target with the full status report."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lookup = labels if labels is not None else default_labels(batch.sparkSession)
        overwrite(status_report(batch, lookup), target, fmt, options)

    return write


def replace_with_top(target: str, k: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer keeping the versioned table at ``target`` equal to the running top ``k``."""
    tables: list[VersionedTable] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not tables:
            tables.append(VersionedTable(batch.sparkSession, target, TOP_SCHEMA))
        candidates = batch.select("ip", "count").unionByName(tables[0].read())
        latest = candidates.groupBy("ip").agg(F.max("count").alias("count"))
        tables[0].replace(top_k(latest, "ip", k))

    return write


def read_top(spark: SparkSession, target: str) -> DataFrame:
    """The current top clients: ``ip`` and ``count``."""
    return VersionedTable(spark, target, TOP_SCHEMA).read()


def start_status_counts(
    lines: DataFrame, target: str | None, checkpoint_base: str, labels: DataFrame | None = None,
    fmt: str = "parquet", options: dict | None = None, reset: bool = False, once: bool = False,
    state_partitions: int | None = STATUS_STATE_PARTITIONS,
) -> StreamingQuery:
    """Starts the running status report; the target always holds the full report."""
    spark = lines.sparkSession
    if reset:
        emptied(spark, REPORT_SCHEMA, target, fmt, options)
    writer = (
        status_count_stream(lines).writeStream.outputMode("complete")
        .foreachBatch(replace_with_report(target, labels, fmt, options))
        .option("checkpointLocation", checkpoint_location(spark, checkpoint_base, reset))
    )
    return start_stream(writer, once=once, state_partitions=state_partitions, spark=spark)


def start_top_ips(
    lines: DataFrame, target: str, checkpoint_base: str, k: int = 10, reset: bool = False,
    once: bool = False, state_partitions: int | None = None,
) -> StreamingQuery:
    """Starts the running top-``k`` client report; the target holds the current top ``k``."""
    spark = lines.sparkSession
    if reset:
        VersionedTable(spark, target, TOP_SCHEMA).replace(literal_rows(spark, [], TOP_SCHEMA))
    writer = (
        ip_count_stream(lines).writeStream.outputMode("update")
        .foreachBatch(replace_with_top(target, k))
        .option("checkpointLocation", checkpoint_location(spark, checkpoint_base, reset))
    )
    return start_stream(writer, once=once, state_partitions=state_partitions, spark=spark)
