WITH {archive_lines},
{parsed_lines}
, cleaned AS (SELECT * REPLACE (translate(call_type, '"-|,', '') AS call_type) FROM parsed_lines WHERE NOT is_malformed)
SELECT CAST(date_trunc('month', file_time) AS DATE) AS month, call_type, count(*) AS n_calls FROM cleaned GROUP BY 1, 2
