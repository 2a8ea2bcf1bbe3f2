-- Live 404/500 rows whose window ended a minute or more before the latest earlier event time.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
WITH -- Lenient status event: first "[time] "..." ddd" anywhere in the line.
lenient AS (
    SELECT
        seq, received_at,
        regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 2) AS code,
        CASE WHEN regexp_full_match(regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 1), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 1), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS event_time
    FROM live_log
),
kept AS (
    SELECT seq, received_at, event_time, code
    FROM lenient
    WHERE code IN ('404', '500') AND event_time IS NOT NULL
),
seen AS (
    SELECT
        *,
        max(event_time) OVER (
            ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen_max
    FROM kept
)
SELECT
    seq,
    event_time,
    code,
    make_timestamp(CAST(floor(epoch(event_time) / 10) * 10 AS BIGINT) * 1000000) AS window_start,
    seen_max - INTERVAL 1 MINUTE AS watermark
FROM seen
WHERE seen_max IS NOT NULL
  AND make_timestamp(CAST(floor(epoch(event_time) / 10) * 10 AS BIGINT) * 1000000) + INTERVAL 10 SECOND <= seen_max - INTERVAL 1 MINUTE
