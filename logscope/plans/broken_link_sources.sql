-- Addresses answered 404 and the pages that link to them, from combined-format lines.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
WITH matched AS (
    SELECT regexp_extract(value, '^([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+) \[([^\n]*?)\] "([A-Z]+) ([^ \t\n\r\x0B\f]+) ([^ \t\n\r\x0B\f]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"$',
        ['ip', 'logname', 'usr', 'time', 'method', 'url', 'protocol', 'code', 'size', 'referer', 'agent']) AS g
    FROM access_log
)
SELECT g.url AS url, g.referer AS referer, count(*) AS count
FROM matched
WHERE g.code = '404' AND g.referer NOT IN ('', '-')
GROUP BY ALL
