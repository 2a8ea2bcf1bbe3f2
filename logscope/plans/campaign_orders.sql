-- Clients and orders of each link code; an order belongs to the code its client came with last.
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
),
kept AS (
    SELECT DISTINCT ip, epoch(event_time) AS t, url, split_part(url, '?', 1) AS page,
        list_filter(string_split(url[length(split_part(url, '?', 1)) + 2:], '&'), lambda p: starts_with(p, 'ref=') AND length(p) > 4)[1][5:] AS ref
    FROM parsed
    WHERE event_time IS NOT NULL AND code < 400
),
touches AS (SELECT ip, t, min(ref) AS ref FROM kept WHERE ref IS NOT NULL GROUP BY ip, t),
placed AS (SELECT ip, url, min(t) AS t FROM kept WHERE page = '/commande/confirmation' GROUP BY ip, url),
credited AS (SELECT touches.ref FROM placed ASOF LEFT JOIN touches ON placed.ip = touches.ip AND placed.t >= touches.t),
shares AS (
    SELECT ref, ip, 0 AS n FROM kept WHERE ref IS NOT NULL
    UNION ALL
    SELECT ref, NULL, 1 FROM credited
)
SELECT ref, count(DISTINCT ip) AS clients, CAST(sum(n) AS BIGINT) AS orders
FROM shares
GROUP BY ref
