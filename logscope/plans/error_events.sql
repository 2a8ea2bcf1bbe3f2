-- Live lines whose lenient status code is 404 or 500.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
WITH -- Lenient status event: first "[time] "..." ddd" anywhere in the line.
lenient AS (
    SELECT
        seq,
        regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 2) AS code,
        CASE WHEN regexp_full_match(regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 1), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(regexp_extract(value, '\[([^\n]*?)\] "[^\n]*?" ([0-9]{3})', 1), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS event_time
    FROM live_log
)
SELECT seq, event_time, code FROM lenient WHERE code IN ('404', '500')
