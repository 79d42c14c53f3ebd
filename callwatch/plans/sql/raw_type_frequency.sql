WITH {archive_lines},
{parsed_lines}
SELECT call_type, count(*) AS n_calls FROM parsed_lines GROUP BY call_type
