"""Starting streaming queries with a chosen trigger and state layout."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_stream(
    writer: DataStreamWriter,
    once: bool = False,
    state_partitions: int | None = None,
    spark: SparkSession | None = None,
) -> StreamingQuery:
    """Starts ``writer``; with ``once`` it processes what is available, then stops.

    ``state_partitions`` fixes how many partitions the stream's state store
    has. Spark records that number in the checkpoint at the first run, so it
    only matters then; later runs keep the recorded layout.
    """
    if once:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None or spark is None:
        return writer.start()
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)
