"""Expected traffic of the next day, from the hours of past days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.visits import timed_requests


def hourly_requests(lines: DataFrame) -> DataFrame:
    """Valid requests per hour of event time: ``hour`` (hours since 1970, UTC) and ``requests``.

    A line of a file that was shipped twice counts once.
    """
    requests = timed_requests(lines, ("file_name", "line_no")).select("file_name", "line_no", "t")
    once = requests.dropDuplicates(["file_name", "line_no"])
    return once.groupBy(F.floor(F.col("t") / 3600).alias("hour")).agg(F.count("*").alias("requests"))


def next_day(hourly: DataFrame, days: int = 28) -> DataFrame:
    """Requests to expect in each hour of the UTC day after the last one: ``hour_start, expected``.

    The median of that hour over the last ``days`` days, so that incidents, and a first or
    last day that is only partly in the log, carry little weight. Hours without requests
    count as zero from the first day on. No rows without requests.
    """
    day = F.floor(F.col("hour") / 24)
    span = hourly.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("last is not null")
    begin = F.greatest(F.col("first"), F.col("last") - (days - 1))
    past = span.select("last", F.explode(F.sequence(begin, "last")).alias("day"))
    hours = past.select("last", F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias("hour"))
    filled = hours.join(hourly, "hour", "left").select("last", "hour", F.coalesce("requests", F.lit(0)).alias("requests"))
    start = F.timestamp_seconds(((F.col("last") + 1) * 24 + F.col("of_day")) * 3600)
    return (
        filled.groupBy("last", F.pmod("hour", F.lit(24)).alias("of_day"))
        .agg(F.median("requests").alias("expected"))
        .select(start.alias("hour_start"), "expected")
    )
