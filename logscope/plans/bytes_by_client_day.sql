-- Valid requests, bytes served and size-less requests per client and UTC day.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
WITH -- Strict Common Log Format: the whole line must match; groups by name.
strict AS (
    SELECT
        file_name,
        line_no,
        value,
        coalesce(regexp_full_match(value, '([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) \[([^\n]*?)\] "([A-Z]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+)" ([0-9]{3}) ([0-9]+|-)'), false) AS valid,
        regexp_extract(value, '^([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) \[([^\n]*?)\] "([A-Z]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+)" ([0-9]{3}) ([0-9]+|-)$',
            ['ip', 'logname', 'usr', 'time', 'method', 'url', 'protocol', 'code', 'size']) AS g
    FROM access_log
),
parsed AS (
    SELECT
        file_name,
        line_no,
        g.ip AS ip,
        g.logname AS logname,
        g.usr AS "user",
        '[' || g.time || ']' AS "timestamp",
        g.method AS method,
        g.url AS url,
        g.protocol AS protocol,
        CAST(g.code AS INTEGER) AS code,
        CASE WHEN g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS size,
        g.size = '-' AS no_size,
        CASE WHEN regexp_full_match(g.time, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS event_time
    FROM strict
    WHERE valid
)
SELECT
    ip,
    CAST(event_time AS DATE) AS day,
    CAST(count(*) AS BIGINT) AS requests,
    CAST(sum(size) AS BIGINT) AS bytes,
    CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS unknown_size
FROM parsed
GROUP BY 1, 2
