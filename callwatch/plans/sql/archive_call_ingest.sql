WITH {archive_lines},
{parsed_lines}
SELECT file_name, address, call_type, date_time, latitude, longitude, report_location, incident_id FROM parsed_lines WHERE NOT is_malformed
