WITH {archive_lines},
{parsed_lines}
SELECT call_type AS raw_type, translate(call_type, '"-|,', '') AS clean_type, count(*) AS n_calls FROM parsed_lines WHERE NOT is_malformed GROUP BY call_type
