WITH {feed_intervals},
{parsed_lines}, cleaned AS (SELECT * REPLACE (translate(call_type, '"-|,', '') AS call_type) FROM parsed_lines WHERE NOT is_malformed),
counts AS (SELECT batch_start, call_type, count(*) AS n_calls FROM cleaned WHERE NOT fire_only OR (regexp_matches(call_type, '(?i)(^|[^\p{L}\p{Nd}_])fire([^\p{L}\p{Nd}_]|$)') AND NOT regexp_matches(call_type, '[\n\r\x{85}\x{2028}\x{2029}]')) GROUP BY batch_start, call_type)
SELECT batch_start, call_type, n_calls, CAST(sum(n_calls) OVER (PARTITION BY call_type ORDER BY batch_start) AS BIGINT) AS total_calls FROM counts
