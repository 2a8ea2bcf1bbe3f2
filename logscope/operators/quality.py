"""Parse quality per log file: how much of each file the reports can use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.grammar import clf_event_time
from logscope.operators.parse import PARTS, with_parts


def parse_quality_by_file(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per ``file_name``: ``lines, valid, malformed, no_size, bad_time``.

    ``no_size`` counts valid lines whose size is ``-``; ``bad_time`` valid
    lines whose time cannot be read. One parse per line, one aggregate.
    """
    parts = with_parts(lines.select("file_name", value), value).withColumnRenamed(PARTS, "p")
    valid = F.col("p").isNotNull()
    return parts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("malformed"),
        F.count_if(valid & (F.col("p")[8] == "-")).alias("no_size"),
        F.count_if(valid & clf_event_time(F.col("p")[3]).isNull()).alias("bad_time"),
    )
