WITH {archive_lines},
{parsed_lines}
SELECT count(DISTINCT call_type) + CAST(bool_or(is_malformed) AS BIGINT) AS n_raw_types, count(DISTINCT CASE WHEN NOT is_malformed THEN translate(call_type, '"-|,', '') END) AS n_clean_types FROM parsed_lines
