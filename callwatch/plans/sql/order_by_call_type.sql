WITH {archive_lines},
{parsed_lines}
, cleaned AS (SELECT * REPLACE (translate(call_type, '"-|,', '') AS call_type) FROM parsed_lines WHERE NOT is_malformed),
freq AS (SELECT call_type, count(*) AS n_calls FROM cleaned GROUP BY call_type)
SELECT row_number() OVER (ORDER BY call_type) AS position, call_type, n_calls FROM freq
