"""Streaming jobs over recorded feeds: exact reports, and lateness bounds for windows."""

from __future__ import annotations

import pytest

from logscope.plans import live, reference_sql
from logscope.sources.tables import ACCESS_LOG_SCHEMA, LIVE_LOG_SCHEMA
from tests.compare import duckdb_result

LENIENT = r'\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})'
TIME_SHAPE = r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"


def window_bounds_sql(table: str, order: str) -> str:
    """Per (window, code): rows that no watermark may drop ("sure") and all kept rows."""
    t = f"regexp_extract(value, '{LENIENT}', 1)"
    return f"""
    WITH kept AS (
        SELECT {order.replace(' ', '')} AS _o, *
        FROM (
            SELECT *,
                regexp_extract(value, '{LENIENT}', 2) AS code,
                CASE WHEN regexp_full_match({t}, '{TIME_SHAPE}')
                     THEN try_strptime({t}, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS event_time
            FROM {table}
        )
        WHERE code IN ('404', '500') AND event_time IS NOT NULL
    ),
    seen AS (
        SELECT *,
            max(event_time) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
            make_timestamp(CAST(floor(epoch(event_time) / 10) * 10 AS BIGINT) * 1000000) AS start_time
        FROM kept
    )
    SELECT start_time, code,
        count(*) FILTER (WHERE m IS NULL OR start_time + INTERVAL 10 SECOND > m - INTERVAL 1 MINUTE) AS sure,
        count(*) AS total
    FROM seen
    GROUP BY start_time, code
    """


def assert_within_bounds(result, bounds) -> None:
    got = {(r.start_time, r.code): (r.end_time, r["count"]) for r in result.collect()}
    expected = {(row.start_time.to_pydatetime(), row.code): (row.sure, row.total) for row in bounds.itertuples()}
    for key, (end, count) in got.items():
        assert key in expected, f"unexpected window {key}"
        sure, total = expected[key]
        assert (end - key[0]).total_seconds() == 10
        assert max(sure, 1) <= count <= total, (key, count, sure, total)
    for key, (sure, _total) in expected.items():
        if sure > 0:
            assert key in got, f"missing window {key} with {sure} sure rows"


def test_replayed_log_error_windows_within_lateness_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    bounds = duckdb_result(window_bounds_sql("access_log", "file_name, line_no"), tables)
    result = live.error_windows_replay(spark, tables, micro_batches=20)
    assert_within_bounds(result, bounds)


@pytest.fixture(scope="module")
def empty_feed(spark, tmp_path_factory):
    """A folder of tables without a single line."""
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], LIVE_LOG_SCHEMA).write.parquet(f"{folder}/live_log.parquet")
    spark.createDataFrame([], ACCESS_LOG_SCHEMA).write.parquet(f"{folder}/access_log.parquet")
    return folder


@pytest.mark.parametrize("name, columns", [
    ("error_windows_replay", ["start_time", "end_time", "code", "count"]),
    ("status_counts_stream", ["code", "count", "description", "frequence"]),
    ("top_ips_stream", ["ip", "count"]),
    ("malformed_stream_quarantine", ["seq", "received_at", "value"]),
])
def test_empty_feeds_give_empty_results(spark, empty_feed, name, columns):
    result = getattr(live, name)(spark, empty_feed)
    assert result.columns == columns and result.count() == 0
