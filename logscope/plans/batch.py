"""Batch jobs over the stored access log and the live feed kept as a table.

Each function takes a session and the folder holding the tables
(``access_log.parquet``, ``live_log.parquet``, ``status_labels.parquet``) and
returns the result as a DataFrame. Jobs whose result is a named table write it
first (overwrite) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import (
    archive, counts, forecast, heavy_hitters, lateness, outcomes, parse, programs, rejects, reports, timeseries, visits,
)
from logscope.functions.literals import literal_rows
from logscope.session import fresh_folder, run_folder
from logscope.sinks import overwrite, show_sorted
from logscope.sources.tables import (
    ACCESS_LOG,
    LIVE_LOG,
    STATUS_LABELS,
    read_access_log,
    read_live_log,
    read_status_labels,
    table_path,
)

# Names of the result tables written by the reports.
HTTP_CODES_TABLE = "batch_http_codes"
TOP_IPS_TABLE = "batch_top_ips"
QUARANTINE_TABLE = "malformed_lines"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_access_log(spark, table_path(tables_dir, ACCESS_LOG))


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_live_log(spark, table_path(tables_dir, LIVE_LOG))


def _publish_small(df: DataFrame, table: str) -> DataFrame:
    """Overwrites this run's result table ``table`` with a small ``df`` and returns it.

    Only for results with a size bound (one row per status code, or k rows):
    the rows written are read back once and returned as literals, so the
    result stays valid when a later job overwrites the same table.
    """
    spark = df.sparkSession
    path = run_folder(spark, "tables", table)
    overwrite(df, path)
    written = spark.read.parquet(path)
    return literal_rows(spark, written.collect(), written.schema)


def _publish_new(df: DataFrame, table: str) -> DataFrame:
    """Writes ``df`` as a new table named ``table`` for this job and reads it back."""
    spark = df.sparkSession
    path = fresh_folder(spark, "tables", table)
    overwrite(df, path)
    return spark.read.parquet(path)


# --- Parsing and quality -------------------------------------------------


def parse_clf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request records from every strictly valid stored line."""
    return parse.parse_clf(_log(spark, tables_dir), keep=("file_name", "line_no"))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines the strict grammar rejects, written to a quarantine table."""
    return _publish_new(parse.malformed_lines(_log(spark, tables_dir)), QUARANTINE_TABLE)


def second_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock second of day written in each stored line, for pacing a replay."""
    return parse.second_of_day(_log(spark, tables_dir), keep=("file_name", "line_no"))


def timestamp_check(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Stored lines without a well-shaped timestamp (strict: fail on the first)."""
    return parse.misshapen_timestamps(_log(spark, tables_dir), strict=strict)


def grammar_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines whose status differs between the strict and lenient grammars."""
    return parse.grammar_mismatches(_log(spark, tables_dir), keep=("file_name", "line_no"))


def parse_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, valid, malformed, valid without size, valid without a readable time."""
    from logscope.operators.quality import parse_quality_by_file as quality

    return quality(_log(spark, tables_dir))


# --- Counts and reports ---------------------------------------------------


def total_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of strictly valid stored lines."""
    return counts.total_requests(_log(spark, tables_dir))


def count_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored lines per status code."""
    return counts.count_valid_by(_log(spark, tables_dir), ["code"])


def count_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored lines per client address."""
    return counts.count_valid_by(_log(spark, tables_dir), ["ip"])


def count_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored lines per request method."""
    return counts.count_valid_by(_log(spark, tables_dir), ["method"])


def ip_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored lines per (client address, status code)."""
    return counts.count_valid_by(_log(spark, tables_dir), ["ip", "code"])


def http_code_report(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Count, built-in label and share of each status; writes ``batch_http_codes``."""
    report = _publish_small(reports.http_code_report(_log(spark, tables_dir)), HTTP_CODES_TABLE)
    if show:
        show_sorted(report, F.col("count").desc(), F.col("code").asc())
    return report


def http_code_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status report labelled from the ``status_labels`` table; writes ``batch_http_codes``."""
    labels = read_status_labels(spark, table_path(tables_dir, STATUS_LABELS))
    return _publish_small(reports.http_code_report(_log(spark, tables_dir), labels), HTTP_CODES_TABLE)


def live_vs_stored_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status code's count and share in the live feed next to the stored log."""
    return reports.compare_codes({"live": _live(spark, tables_dir), "stored": _log(spark, tables_dir)})


def top_ips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses; writes ``batch_top_ips``."""
    ranked = counts.top_k(counts.count_valid_by(_log(spark, tables_dir), ["ip"]), "ip", k)
    return _publish_small(ranked, TOP_IPS_TABLE)


def approx_top_ips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses from a bounded-memory sketch."""
    return heavy_hitters.approx_top_ips(_log(spark, tables_dir), k)


def top_urls(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs (with query string)."""
    return counts.top_k(counts.count_valid_by(_log(spark, tables_dir), ["url"]), "url", k)


def top_error_urls(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` URLs most often answered 404: broken links."""
    per_url = counts.count_valid_by(
        _log(spark, tables_dir), {"url": F.when(F.col("code") == 404, F.col("url"))}, drop_null_keys=True
    )
    return counts.top_k(per_url, "url", k)


def top_error_ips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` client addresses with the most 404 or 500 answers."""
    per_ip = counts.count_valid_by(
        _log(spark, tables_dir), {"ip": F.when(F.col("code").isin(404, 500), F.col("ip"))},
        drop_null_keys=True,
    )
    return counts.top_k(per_ip, "ip", k)


# --- Time series ------------------------------------------------------------


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored requests per UTC minute of event time."""
    return timeseries.requests_per_minute(_log(spark, tables_dir))


def code_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored lines per (UTC day, status code)."""
    return timeseries.code_counts_by_day(_log(spark, tables_dir))


def error_windows_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """404 and 500 counts per hour of event time in the stored log (lenient grammar)."""
    return timeseries.error_window_counts(_log(spark, tables_dir), "1 hour")


# --- The live feed as a table ----------------------------------------------


def extract_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time and lenient status code of every live line."""
    return parse.status_events(_live(spark, tables_dir), keep=("seq",))


def error_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live lines whose lenient status is 404 or 500."""
    return parse.error_events(_live(spark, tables_dir), keep=("seq",))


def error_windows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """404 and 500 counts per 10-second window over the whole feed, no lateness limit."""
    return timeseries.error_window_counts(_live(spark, tables_dir), "10 seconds")


def error_spike_windows(spark: SparkSession, tables_dir: str, threshold: int = 3) -> DataFrame:
    """10-second windows of the feed whose 404 or 500 count reaches ``threshold``."""
    return timeseries.spike_windows(error_windows_batch(spark, tables_dir), threshold)


def late_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live 404/500 rows that arrive too late for a one-minute watermark."""
    return lateness.late_rows(_live(spark, tables_dir), window="10 seconds", delay="1 minute")


def error_spike_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live minutes whose 404 or 500 count is far above the stored log's baseline."""
    from logscope.operators.anomalies import error_spikes

    return error_spikes(_live(spark, tables_dir), _log(spark, tables_dir))


# --- Traffic breakdowns -------------------------------------------------------


def error_rate_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests, 404/500 errors and error rate per server host and hour."""
    from logscope.operators.traffic import error_rate_by_host as by_host

    return by_host(_log(spark, tables_dir))


def bytes_by_client_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests, bytes served and size-less requests per client and day."""
    from logscope.operators.traffic import bytes_by_client_day as by_client

    return by_client(_log(spark, tables_dir))


def error_windows_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """404 and 500 counts over 1-minute windows sliding by 10 seconds in the live feed."""
    from logscope.operators.traffic import sliding_error_windows

    return sliding_error_windows(_live(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Client sessions (no pause over 30 minutes) among valid stored lines."""
    from logscope.operators.sessions import client_sessions as sessions

    return sessions(_log(spark, tables_dir), gap_seconds)


def top_ips_by_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses of each UTC day (``day, rank, ip, count``)."""
    from logscope.functions.grammar import utc_date

    per_day = counts.count_valid_by(
        _log(spark, tables_dir), {"day": utc_date("event_time"), "ip": F.col("ip")}, drop_null_keys=True
    )
    return counts.top_k_per_group(per_day, "day", "ip", k).select("day", "rank", "ip", "count")


# --- Visitors -------------------------------------------------------------------


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients per day that view the catalogue, fill a cart, pay and get a confirmation."""
    return visits.funnel(_log(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which catalogue page visitors open after which."""
    return visits.page_transitions(_log(spark, tables_dir))


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients first seen on one day come back on each later day."""
    return visits.retention(_log(spark, tables_dir))


def broken_link_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages link to missing addresses."""
    return visits.broken_links(_log(spark, tables_dir))


def bot_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses that behave like programs rather than visitors."""
    return programs.programs(_log(spark, tables_dir))


def error_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors leave after an error on a page, next to other answers."""
    return outcomes.error_exits(_log(spark, tables_dir))


def search_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors search for and how often they then open a catalogue page."""
    return outcomes.search_success(_log(spark, tables_dir))


def campaign_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and orders that each link code brings."""
    return outcomes.campaign_orders(_log(spark, tables_dir))


# --- Operations -------------------------------------------------------------------


def traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to expect in each hour of the day after the stored log ends."""
    return forecast.next_day(forecast.hourly_requests(_log(spark, tables_dir)))


def malformed_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines by the field that is wrong and the form of what stands there."""
    return rejects.malformed_patterns(_log(spark, tables_dir))


# --- The request archive ----------------------------------------------------------


def request_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All requests of the stored log and the live feed, loaded into a new archive split by day."""
    folder = fresh_folder(spark, "request_archive")
    stored = _log(spark, tables_dir).select(F.lit("stored").alias("source"), "file_name", "line_no", "value")
    live = _live(spark, tables_dir).select(
        F.lit("live").alias("source"), F.lit("").alias("file_name"), F.col("seq").alias("line_no"), "value"
    )
    archive.load(stored.unionByName(live), folder)
    return archive.archive(spark, folder)[0].read()
