"""Text and socket sources, the shared counts, and the command-line jobs."""

from __future__ import annotations

import os

from logscope import jobs
from logscope.operators import counts, reports
from logscope.sources import read_text_log, socket_lines
from logscope.sources.tables import LIVE_LOG_SCHEMA
from logscope.streaming.running_reports import read_top

STAMP = "[02/Feb/2025:15:19:50 +0000]"
# Made-up raw log lines, written as plain text files by the tests.
RAW = [
    f'10.0.0.1 - - {STAMP} "GET /a HTTP/1.1" 200 12',
    f'10.0.0.2 - - {STAMP} "GET /b HTTP/1.1" 404 -',
    f'10.0.0.1 - - {STAMP} "POST /c HTTP/1.1" 500 7',
    "garbage line",
    "",
]


def write_text_log(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate((RAW[:2], RAW[2:])):
        with open(f"{folder}/access-{i}.log", "w", encoding="utf-8") as f:
            f.write("\n".join(chunk) + "\n")
    return folder


def test_text_log_reads_every_line_with_its_file(spark, scratch):
    folder = write_text_log(f"{scratch}/logs")
    lines = read_text_log(spark, folder)
    rows = lines.collect()
    assert sorted(r.value for r in rows) == sorted(RAW)
    assert {os.path.basename(r.file_name) for r in rows} == {"access-0.log", "access-1.log"}
    assert counts.total_requests(lines).collect()[0].total == 3


def test_socket_source_is_a_lazy_stream(spark):
    lines = socket_lines(spark, "localhost", 9998)
    assert lines.isStreaming and lines.columns == ["value"]


def test_shared_counts_feed_both_reports(spark):
    lines = spark.createDataFrame([(v,) for v in RAW], "value string")
    kept = reports.shared_counts(lines)
    try:
        report, top = reports.reports_from_counts(kept, k=1)
        assert {r.code: r["count"] for r in report.collect()} == {200: 1, 404: 1, 500: 1}
        assert [(r.ip, r["count"]) for r in top.collect()] == [("10.0.0.1", 2)]
    finally:
        kept.unpersist()


def test_command_line_reports_write_both_tables(spark, scratch):
    folder = write_text_log(f"{scratch}/logs")
    out = f"{scratch}/out"
    args = jobs.parser().parse_args(["reports", "--log", folder, "--text", "--out", out, "--k", "2"])
    jobs.run_reports(spark, args)
    assert spark.read.parquet(f"{out}/batch_http_codes").count() == 3
    assert [r.ip for r in spark.read.parquet(f"{out}/batch_top_ips").orderBy("count").collect()][-1] == "10.0.0.1"
    args = jobs.parser().parse_args(["http-codes", "--log", folder, "--text", "--out", f"{out}/codes"])
    jobs.run_http_codes(spark, args)
    assert spark.read.parquet(f"{out}/codes").count() == 3


def test_reports_without_a_folder_go_to_two_collections():
    args = jobs.parser().parse_args(["reports", "--log", "x", "--format", "mongodb", "--option", "database=shop"])
    assert jobs._table(args, "batch_top_ips") == (None, "mongodb", {"database": "shop", "collection": "batch_top_ips"})


def test_command_line_running_reports_and_quarantine(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [(i, None, v) for i, v in enumerate(RAW)]
    spark.createDataFrame(rows, LIVE_LOG_SCHEMA).coalesce(1).write.parquet(landing)
    for job in ("live-http-codes", "live-top-ips", "quarantine"):
        flags = ["--input", landing, "--target", f"{scratch}/{job}", "--checkpoint", f"{scratch}/{job}-progress", "--once"]
        jobs.JOBS[job](spark, jobs.parser().parse_args([job, *flags]))
    codes = spark.read.parquet(f"{scratch}/live-http-codes").collect()
    assert {(r.code, r["count"]) for r in codes} == {(200, 1), (404, 1), (500, 1)}
    assert {tuple(r) for r in read_top(spark, f"{scratch}/live-top-ips").collect()} == {("10.0.0.1", 2), ("10.0.0.2", 1)}
    assert {(r.seq, r.value) for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {(3, "garbage line"), (4, "")}


def test_command_line_error_windows_once_over_a_landing_folder(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up live lines landed as one Parquet file.
    live = [f'10.0.0.1 - - [02/Feb/2025:15:19:5{i} +0000] "GET /a HTTP/1.1" 404 1' for i in range(3)]
    spark.createDataFrame([(v,) for v in live], "value string").coalesce(1).write.parquet(landing)
    args = jobs.parser().parse_args([
        "error-windows", "--input", landing, "--target", f"{scratch}/out", "--checkpoint", f"{scratch}/ck",
        "--once", "--reset",
    ])
    jobs.run_error_windows(spark, args)
    from logscope.sinks import read_upserted
    from logscope.streaming.error_windows import WINDOW_SCHEMA

    rows = read_upserted(spark, f"{scratch}/out", WINDOW_SCHEMA).collect()
    assert [(r.code, r["count"]) for r in rows] == [("404", 3)]
