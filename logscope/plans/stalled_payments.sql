-- Payments in the live feed without an order confirmation within 30 minutes.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
WITH -- Strict Common Log Format: the whole line must match; groups by name.
strict AS (
    SELECT
        seq,
        received_at,
        value,
        coalesce(regexp_full_match(value, '([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) \[([^\n]*?)\] "([A-Z]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+)" ([0-9]{3}) ([0-9]+|-)'), false) AS valid,
        regexp_extract(value, '^([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) \[([^\n]*?)\] "([A-Z]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+)" ([0-9]{3}) ([0-9]+|-)$',
            ['ip', 'logname', 'usr', 'time', 'method', 'url', 'protocol', 'code', 'size']) AS g
    FROM live_log
),
parsed AS (
    SELECT
        seq,
        received_at,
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
kept AS (SELECT ip, event_time AS t, split_part(url, '?', 1) AS page, code FROM parsed WHERE event_time IS NOT NULL),
paid AS (SELECT DISTINCT ip, t FROM kept WHERE page = '/commande/paiement')
SELECT paid.ip, paid.t AS paying_at, coalesce(bool_or(kept.code IN (404, 500)), false) AS had_error
FROM paid JOIN kept ON kept.ip = paid.ip AND kept.t BETWEEN paid.t AND paid.t + INTERVAL 30 MINUTE
WHERE paid.t + INTERVAL 30 MINUTE <= (SELECT max(t) FROM kept)
GROUP BY ALL
HAVING NOT bool_or(kept.page = '/commande/confirmation' AND kept.code < 400)
