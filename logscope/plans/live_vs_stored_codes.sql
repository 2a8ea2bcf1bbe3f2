-- Each status code's count and share in the live feed next to the stored log.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
WITH lines AS (SELECT 1 AS live, value FROM live_log UNION ALL SELECT 0, value FROM access_log),
valid AS (
    SELECT live, CAST(regexp_extract(value, '^([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) \[([^\n]*?)\] "([A-Z]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+)" ([0-9]{3}) ([0-9]+|-)$', 8) AS INTEGER) AS code
    FROM lines
    WHERE regexp_full_match(value, '([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) \[([^\n]*?)\] "([A-Z]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+)" ([0-9]{3}) ([0-9]+|-)')
),
counts AS (
    SELECT code, CAST(sum(live) AS BIGINT) AS live_count, CAST(sum(1 - live) AS BIGINT) AS stored_count
    FROM valid
    GROUP BY code
),
totals AS (
    SELECT *, CAST(sum(live_count) OVER () AS BIGINT) AS live_total, CAST(sum(stored_count) OVER () AS BIGINT) AS stored_total
    FROM counts
)
SELECT code, live_count, stored_count,
    coalesce(CAST((2 * live_count * 10000 + live_total) // (2 * nullif(live_total, 0)) AS DOUBLE) / 10000, 0) AS live_share,
    coalesce(CAST((2 * stored_count * 10000 + stored_total) // (2 * nullif(stored_total, 0)) AS DOUBLE) / 10000, 0) AS stored_share
FROM totals
