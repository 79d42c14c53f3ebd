WITH {archive_lines},
{parsed_lines}
, cleaned AS (SELECT * REPLACE (translate(call_type, '"-|,', '') AS call_type) FROM parsed_lines WHERE NOT is_malformed),
freq AS (SELECT call_type, count(*) AS n_calls FROM cleaned GROUP BY call_type)
SELECT lower(regexp_replace(regexp_replace(call_type, '^[ \t\x{A0}]+|[ \t\x{A0}]+$', '', 'g'), '[ \t\x{A0}]+', ' ', 'g')) AS folded_type, count(*) AS n_variants, CAST(sum(n_calls) AS BIGINT) AS n_calls
FROM freq GROUP BY 1 HAVING count(*) >= 2
