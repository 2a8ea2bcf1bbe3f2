-- 10-second windows of the live feed with at least 3 answers of 404 (or of 500).
-- DuckDB SQL over the tables access_log, live_log and status_labels.
WITH -- Lenient status event: first "[time] "..." ddd" anywhere in the line.
lenient AS (
    SELECT
        value,
        regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 2) AS code,
        CASE WHEN regexp_full_match(regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 1), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 1), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS event_time
    FROM live_log
)
SELECT
    make_timestamp(CAST(floor(epoch(event_time) / 10) * 10 AS BIGINT) * 1000000) AS start_time,
    make_timestamp(CAST(floor(epoch(event_time) / 10) * 10 AS BIGINT) * 1000000) + INTERVAL 10 SECOND AS end_time,
    code,
    CAST(count(*) AS BIGINT) AS count
FROM lenient
WHERE code IN ('404', '500') AND event_time IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 3
