-- Clock second of day of the first well-shaped timestamp in each stored line.
-- DuckDB SQL over the tables access_log, live_log and status_labels.
SELECT
    file_name,
    line_no,
    CASE WHEN regexp_matches(value, '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\]') THEN
        CAST(regexp_extract(value, '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\]', 1) AS INTEGER) * 3600
        + CAST(regexp_extract(value, '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\]', 2) AS INTEGER) * 60
        + CAST(regexp_extract(value, '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4}\]', 3) AS INTEGER)
    END AS second_of_day
FROM access_log
