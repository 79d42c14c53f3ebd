WITH {archive_lines},
{parsed_lines}
, cleaned AS (SELECT * REPLACE (translate(call_type, '"-|,', '') AS call_type) FROM parsed_lines WHERE NOT is_malformed)
SELECT call_type, count(*) AS n_calls FROM cleaned WHERE (regexp_matches(call_type, '(?i)(^|[^\p{L}\p{Nd}_])fire([^\p{L}\p{Nd}_]|$)') AND NOT regexp_matches(call_type, '[\n\r\x{85}\x{2028}\x{2029}]')) GROUP BY call_type
