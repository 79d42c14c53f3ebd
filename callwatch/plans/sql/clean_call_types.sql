WITH {archive_lines},
{parsed_lines}
, cleaned AS (SELECT * REPLACE (translate(call_type, '"-|,', '') AS call_type) FROM parsed_lines WHERE NOT is_malformed)
SELECT file_name, line_no, address, call_type, date_time, latitude, longitude, report_location, incident_id FROM cleaned
