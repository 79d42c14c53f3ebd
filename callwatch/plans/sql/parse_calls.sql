WITH {archive_lines},
{parsed_lines}
SELECT file_name, line_no, address, call_type, date_time, latitude, longitude, report_location, incident_id, raw_line, is_malformed FROM parsed_lines
