"""The status-code report: count, label and share of every status seen."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.labels import OTHER_CODE, default_labels
from logscope.functions.numeric import share
from logscope.operators.counts import count_valid_by, top_k

REPORT_COLUMNS = ("code", "count", "description", "frequence")


def bounded_labels(labels: DataFrame) -> DataFrame:
    """A label table reduced to one row per three-digit code.

    Status codes have three digits, so the result has at most 1,000 rows
    whatever the input holds; that bound is what makes it safe to broadcast.
    Codes are expected to be unique; if one is not, its smallest non-null
    description wins, so the report never gains rows from the join.
    """
    code = F.col("code").cast("int")
    return (
        labels.where((code >= 0) & (code <= 999))
        .groupBy(code.alias("code"))
        .agg(F.min("description").alias("description"))
    )


def describe_codes(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``description`` to per-code counts; codes without a label get ``Autre code``.

    A left join: every counted code keeps its row, and labelled codes that
    were never seen add none.
    """
    joined = counts.join(F.broadcast(bounded_labels(labels)), on="code", how="left")
    return joined.withColumn("description", F.coalesce(F.col("description"), F.lit(OTHER_CODE)))


def add_frequency(counts: DataFrame, count_col: str = "count", name: str = "frequence") -> DataFrame:
    """Adds each row's share of the total count, rounded half-up to 4 decimals.

    The total comes from a window over all rows. That is a single task, which
    is fine here because it runs on the aggregate: one row per status code.
    """
    with_total = counts.withColumn("__total", F.sum(count_col).over(Window.partitionBy()))
    return with_total.withColumn(name, share(F.col(count_col), F.col("__total"))).drop("__total")


def status_report(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels and shares for per-code counts ``(code int, count bigint)``."""
    return add_frequency(describe_codes(counts, labels)).select(*REPORT_COLUMNS)


def http_code_report(lines: DataFrame, labels: DataFrame | None = None, value: str = "value") -> DataFrame:
    """Count, label and share of each status code among strictly valid lines.

    ``labels`` is a ``(code, description)`` table; by default the five
    built-in labels. The share's denominator is the number of valid lines, and
    it comes from the same scan as the counts.
    """
    if labels is None:
        labels = default_labels(lines.sparkSession)
    counts = count_valid_by(lines, ["code"], value=value)
    return status_report(counts, labels)


def sorted_for_display(report: DataFrame) -> DataFrame:
    """The report ordered as it is shown: count descending, then code."""
    return report.orderBy(F.col("count").desc(), F.col("code").asc())


def compare_codes(logs: Mapping[str, DataFrame], value: str = "value") -> DataFrame:
    """Each status code's count and share in several logs, side by side.

    ``logs`` maps a name to lines. Columns: ``code``, then ``<name>_count`` and
    ``<name>_share`` for each log; both are 0 where the log lacks the code or has no
    valid line. Totals come from a window over the counts: 1,000 rows at most.
    """
    counted = [count_valid_by(lines, ["code"], value=value).withColumn("log", F.lit(name)) for name, lines in logs.items()]
    per_log = {name: F.sum(F.when(F.col("log") == name, F.col("count")).otherwise(0)) for name in logs}
    counts = reduce(DataFrame.union, counted).groupBy("code").agg(*(n.alias(f"{name}_count") for name, n in per_log.items()))
    total = lambda name: F.sum(f"{name}_count").over(Window.partitionBy())
    totals = counts.select("*", *(total(name).alias(f"__{name}") for name in logs))
    shares = (F.coalesce(share(F.col(f"{name}_count"), F.col(f"__{name}")), F.lit(0.0)).alias(f"{name}_share") for name in logs)
    return totals.select("code", *(f"{name}_count" for name in logs), *shares)


def shared_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Valid lines per client and status, kept for several reports.

    One scan and one aggregate serve both the status report and the client ranking;
    what is kept has a row per client and status, not one per line. Call
    ``unpersist()`` when the reports are written.
    """
    return count_valid_by(lines, ["ip", "code"], value=value).persist()


def reports_from_counts(counts: DataFrame, labels: DataFrame | None = None, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Status report and top-``k`` clients, both rolled up from ``shared_counts``."""
    if labels is None:
        labels = default_labels(counts.sparkSession)
    by_code, by_ip = (counts.groupBy(key).agg(F.sum("count").alias("count")) for key in ("code", "ip"))
    return status_report(by_code, labels), top_k(by_ip, "ip", k)
