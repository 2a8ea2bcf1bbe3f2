-- 404 and 500 counts over 1-minute windows sliding by 10 seconds in the live feed.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
WITH -- Lenient status event: first "[time] "..." ddd" anywhere in the line.
lenient AS (
    SELECT
        value,
        regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 2) AS code,
        CASE WHEN regexp_full_match(regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 1), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 1), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS event_time
    FROM live_log
),
kept AS (
    SELECT code, epoch(event_time) AS t
    FROM lenient
    WHERE code IN ('404', '500') AND event_time IS NOT NULL
),
windows AS (
    SELECT code, CAST(floor(t / 10) * 10 AS BIGINT) - 10 * k AS start_s
    FROM kept, range(0, 6) AS r(k)
)
SELECT
    make_timestamp(start_s * 1000000) AS start_time,
    make_timestamp((start_s + 60) * 1000000) AS end_time,
    code,
    CAST(count(*) AS BIGINT) AS count
FROM windows
GROUP BY 1, 2, 3
