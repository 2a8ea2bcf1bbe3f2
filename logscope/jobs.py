"""Command-line jobs for ``spark-submit``.

    spark-submit -m logscope http-codes  --log hdfs:///logs/ --text --out hdfs:///results/batch_http_codes
    spark-submit -m logscope top-ips     --log s3a://bucket/access_log.parquet --out ... --k 10
    spark-submit -m logscope reports     --log hdfs:///logs/ --text --out hdfs:///results/   (both, one scan)
    spark-submit -m logscope reports     --log hdfs:///logs/ --text --format mongodb         (both, two collections)
    spark-submit -m logscope error-windows --input hdfs:///landing/ --target ... --checkpoint ...
    spark-submit -m logscope error-windows --socket-host feed --socket-port 9998 --target ... --checkpoint ...
    spark-submit -m logscope live-http-codes | live-top-ips | quarantine | stalled-payments  --input ... --target ... --checkpoint ...

(or ``python -m logscope ...`` with a local master). ``--format``/``--option``
select another sink, e.g. ``--format mongodb --option collection=stream_errors``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators.counts import count_valid_by, top_k
from logscope.operators.reports import http_code_report, reports_from_counts, shared_counts
from logscope.session import build_session
from logscope.sinks import overwrite, show_sorted
from logscope.sources.socket import socket_lines
from logscope.sources.tables import LIVE_LOG_SCHEMA, read_access_log, read_status_labels, read_text_log
from logscope.streaming.error_windows import start_error_windows
from logscope.streaming.quarantine import start_quarantine
from logscope.streaming.running_reports import start_status_counts, start_top_ips
from logscope.streaming.stalled_payments import start_stalled_payments


def _options(pairs: Sequence[str]) -> dict:
    out = {}
    for pair in pairs or ():
        key, _, val = pair.partition("=")
        out[key] = val
    return out


def _read_log(spark: SparkSession, args) -> DataFrame:
    return read_text_log(spark, args.log) if args.text else read_access_log(spark, args.log)


def run_http_codes(spark: SparkSession, args) -> DataFrame:
    """Status report: count, label and share per code; shown, then written."""
    labels = read_status_labels(spark, args.labels) if args.labels else None
    # The report is one row per status code; keep it so writing and showing
    # it scan the log once.
    report = http_code_report(_read_log(spark, args), labels).persist()
    overwrite(report, args.out, args.format, _options(args.option))
    show_sorted(report, F.col("count").desc(), F.col("code").asc())
    return report


def run_top_ips(spark: SparkSession, args) -> DataFrame:
    """The ``k`` busiest client addresses; shown, then written."""
    top = top_k(count_valid_by(_read_log(spark, args), ["ip"]), "ip", args.k).persist()
    overwrite(top, args.out, args.format, _options(args.option))
    top.show(args.k, truncate=False)
    return top


def run_reports(spark: SparkSession, args) -> None:
    """Status report and top clients from one scan of the log, written to two tables.

    They are folders of ``--out``, or without it collections of the sink.
    """
    labels = read_status_labels(spark, args.labels) if args.labels else None
    counts = shared_counts(_read_log(spark, args))
    try:
        for name, report in zip(("batch_http_codes", "batch_top_ips"), reports_from_counts(counts, labels, args.k)):
            overwrite(report, *_table(args, name))
    finally:
        counts.unpersist()


def _table(args, name: str) -> tuple[str | None, str, dict]:
    """Path, format and options of the result table ``name``."""
    options = _options(args.option)
    if args.out:
        return f"{args.out.rstrip('/')}/{name}", args.format, options
    return None, args.format, {**options, "collection": name}


def _live_lines(spark: SparkSession, args, schema: str = "value string") -> DataFrame:
    if args.socket_host:
        return socket_lines(spark, args.socket_host, args.socket_port)
    if args.text:
        return spark.readStream.schema("value string").text(args.input)
    return spark.readStream.schema(schema).parquet(args.input)


def run_error_windows(spark: SparkSession, args) -> None:
    """Live 404/500 counts per window, upserted until stopped (or once with ``--once``)."""
    query = start_error_windows(
        _live_lines(spark, args), args.target, args.checkpoint, window=args.window, lateness=args.lateness,
        fmt=args.format, options=_options(args.option), reset=args.reset, once=args.once, show=True,
    )
    query.awaitTermination()


def run_live_http_codes(spark: SparkSession, args) -> None:
    """Running status report, rewritten after each micro-batch."""
    start_status_counts(
        _live_lines(spark, args), args.target, args.checkpoint, fmt=args.format, options=_options(args.option),
        reset=args.reset, once=args.once,
    ).awaitTermination()


def run_live_top_ips(spark: SparkSession, args) -> None:
    """Running top clients; read them with ``streaming.running_reports.read_top``."""
    start_top_ips(
        _live_lines(spark, args), args.target, args.checkpoint, k=args.k, reset=args.reset, once=args.once
    ).awaitTermination()


def run_quarantine(spark: SparkSession, args) -> None:
    """Live lines that the strict grammar rejects, appended to a table with whatever identifies them."""
    lines = _live_lines(spark, args, LIVE_LOG_SCHEMA)
    start_quarantine(lines, args.target, args.checkpoint, columns=lines.columns, once=args.once).awaitTermination()


def run_stalled_payments(spark: SparkSession, args) -> None:
    """Payments without a confirmation; read them with ``streaming.stalled_payments.read_stalled``."""
    start_stalled_payments(_live_lines(spark, args), args.target, args.checkpoint, once=args.once).awaitTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logscope", description="Web access-log analytics on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    def sink_args(sp):
        sp.add_argument("--format", default="parquet", help="sink data source (default parquet)")
        sp.add_argument("--option", action="append", help="sink option key=value (repeatable)")

    for name in ("http-codes", "top-ips", "reports"):
        sp = sub.add_parser(name)
        sp.add_argument("--log", required=True, help="log location: Parquet table, or text with --text")
        sp.add_argument("--text", action="store_true", help="the log is plain text, one request per line")
        sp.add_argument("--out", help="result location (path sinks)")
        sink_args(sp)
        if name != "top-ips":
            sp.add_argument("--labels", help="status_labels table to label codes from")
        if name != "http-codes":
            sp.add_argument("--k", type=int, default=10)

    for name in ("error-windows", "live-http-codes", "live-top-ips", "quarantine", "stalled-payments"):
        sp = sub.add_parser(name)
        sp.add_argument("--input", help="folder the live lines land in (Parquet with a value column)")
        sp.add_argument("--text", action="store_true", help="landed files are plain text")
        sp.add_argument("--socket-host", help="read newline-delimited lines from this TCP host instead")
        sp.add_argument("--socket-port", type=int, default=9998)
        sp.add_argument("--target", help="result location (path sinks)")
        sp.add_argument("--checkpoint", required=True, help="checkpoint base folder (shared storage)")
        sp.add_argument("--once", action="store_true", help="process what is available, then stop")
        if name not in ("quarantine", "stalled-payments"):
            sp.add_argument("--reset", action="store_true", help="empty the target and start a new checkpoint")
        if name == "error-windows":
            sp.add_argument("--window", default="10 seconds")
            sp.add_argument("--lateness", default="1 minute")
        if name == "live-top-ips":
            sp.add_argument("--k", type=int, default=10)
        if name in ("error-windows", "live-http-codes"):
            sink_args(sp)
    return p


JOBS = {
    "http-codes": run_http_codes,
    "top-ips": run_top_ips,
    "reports": run_reports,
    "error-windows": run_error_windows,
    "live-http-codes": run_live_http_codes,
    "live-top-ips": run_live_top_ips,
    "quarantine": run_quarantine,
    "stalled-payments": run_stalled_payments,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    JOBS[args.job](build_session(f"logscope-{args.job}"), args)
