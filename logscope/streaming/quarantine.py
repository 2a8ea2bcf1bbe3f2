"""Set aside live lines that fail the strict grammar, exactly once.

The quarantine is a Parquet file sink: Spark records which files each
micro-batch committed, so a batch that is replayed after a failure never
adds its lines twice, and readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logscope.operators.parse import malformed_lines
from logscope.streaming.checkpoints import checkpoint_location
from logscope.streaming.runner import start_stream


def start_quarantine(
    lines: DataFrame, target: str, checkpoint_base: str, columns=("seq", "received_at", "value"),
    once: bool = False,
) -> StreamingQuery:
    """Appends each micro-batch's rejected lines (``columns`` unchanged) to ``target``.

    The sink's commit log lives in the target folder and is tied to the
    checkpoint, so starting over means a new target *and* a new checkpoint.
    """
    spark = lines.sparkSession
    rejected = malformed_lines(lines).select(*columns)
    location = checkpoint_location(spark, checkpoint_base)
    writer = (
        rejected.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", location)
    )
    return start_stream(writer, once=once, spark=spark)
