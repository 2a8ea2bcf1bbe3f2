-- Stored lines without a well-shaped timestamp.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
SELECT file_name, line_no, value
FROM access_log
WHERE NOT regexp_matches(value, '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\]')
