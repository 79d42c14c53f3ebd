WITH {archive_lines},
{parsed_lines}
SELECT * FROM (
SELECT 'address' AS field, count(*) AS n_calls, count(*) FILTER (WHERE address = '') AS n_empty, count(*) FILTER (WHERE address <> '' AND regexp_full_match(address, '[ \t\x{A0}]+')) AS n_blank FROM parsed_lines WHERE NOT is_malformed
UNION ALL
SELECT 'call_type' AS field, count(*) AS n_calls, count(*) FILTER (WHERE call_type = '') AS n_empty, count(*) FILTER (WHERE call_type <> '' AND regexp_full_match(call_type, '[ \t\x{A0}]+')) AS n_blank FROM parsed_lines WHERE NOT is_malformed
UNION ALL
SELECT 'date_time' AS field, count(*) AS n_calls, count(*) FILTER (WHERE date_time = '') AS n_empty, count(*) FILTER (WHERE date_time <> '' AND regexp_full_match(date_time, '[ \t\x{A0}]+')) AS n_blank FROM parsed_lines WHERE NOT is_malformed
UNION ALL
SELECT 'latitude' AS field, count(*) AS n_calls, count(*) FILTER (WHERE latitude = '') AS n_empty, count(*) FILTER (WHERE latitude <> '' AND regexp_full_match(latitude, '[ \t\x{A0}]+')) AS n_blank FROM parsed_lines WHERE NOT is_malformed
UNION ALL
SELECT 'longitude' AS field, count(*) AS n_calls, count(*) FILTER (WHERE longitude = '') AS n_empty, count(*) FILTER (WHERE longitude <> '' AND regexp_full_match(longitude, '[ \t\x{A0}]+')) AS n_blank FROM parsed_lines WHERE NOT is_malformed
UNION ALL
SELECT 'report_location' AS field, count(*) AS n_calls, count(*) FILTER (WHERE report_location = '') AS n_empty, count(*) FILTER (WHERE report_location <> '' AND regexp_full_match(report_location, '[ \t\x{A0}]+')) AS n_blank FROM parsed_lines WHERE NOT is_malformed
UNION ALL
SELECT 'incident_id' AS field, count(*) AS n_calls, count(*) FILTER (WHERE incident_id = '') AS n_empty, count(*) FILTER (WHERE incident_id <> '' AND regexp_full_match(incident_id, '[ \t\x{A0}]+')) AS n_blank FROM parsed_lines WHERE NOT is_malformed
)
