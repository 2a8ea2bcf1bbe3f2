"""Live lines read as a TCP client from a newline-delimited feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Streaming DataFrame ``value: string`` of newline-delimited lines from ``host:port``.

    Spark's socket source keeps no offsets, so it cannot be replayed after a
    failure; use it for demonstrations and prefer a file or message-bus source
    (see ``sources.replay``) for anything that must survive a restart.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .load()
    )
