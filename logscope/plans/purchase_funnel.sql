-- Clients per UTC day that reach each stage on the way to an order, in order of time.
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
    SELECT DISTINCT ip, CAST(event_time AS DATE) AS day, event_time AS t, split_part(url, '?', 1) AS page
    FROM parsed
    WHERE event_time IS NOT NULL AND code < 400
),
one AS (SELECT ip, day, min(t) AS t FROM kept WHERE starts_with(page, '/catalogue/') GROUP BY ALL),
two AS (
    SELECT k.ip, k.day, min(k.t) AS t FROM kept k JOIN one p ON k.ip = p.ip AND k.day = p.day AND k.t >= p.t
    WHERE page = '/panier' OR starts_with(page, '/panier/') GROUP BY ALL
),
three AS (
    SELECT k.ip, k.day, min(k.t) AS t FROM kept k JOIN two p ON k.ip = p.ip AND k.day = p.day AND k.t >= p.t
    WHERE page = '/commande/paiement' GROUP BY ALL
),
four AS (
    SELECT k.ip, k.day, min(k.t) AS t FROM kept k JOIN three p ON k.ip = p.ip AND k.day = p.day AND k.t >= p.t
    WHERE page = '/commande/confirmation' GROUP BY ALL
)
SELECT day, count(*) AS viewed, count(two.t) AS carted, count(three.t) AS paying, count(four.t) AS ordered
FROM one LEFT JOIN two USING (ip, day) LEFT JOIN three USING (ip, day) LEFT JOIN four USING (ip, day)
GROUP BY day
