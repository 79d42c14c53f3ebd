WITH {archive_lines},
{parsed_lines}
, timed AS (
    SELECT file_name, file_time,
           CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(date_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M') THEN try_strptime(date_time, '%m/%d/%Y %I:%M:%S %p')
           END AS t
    FROM parsed_lines WHERE NOT is_malformed
),
per_file AS (
    SELECT file_name, max(file_time) AS file_time, count(*) AS n_calls, count(t) AS n_dated,
           min(t) AS oldest_call_time, max(t) AS newest_call_time,
           median(trunc((epoch_us(file_time) - epoch_us(t)) / 1000000)) / 3600.0 AS median_lag_hours
    FROM timed GROUP BY file_name
)
SELECT *, coalesce(median_lag_hours > 24, false) AS is_late FROM per_file
