WITH {archive_lines},
{parsed_lines}
, cleaned AS (SELECT * REPLACE (translate(call_type, '"-|,', '') AS call_type) FROM parsed_lines WHERE NOT is_malformed)
SELECT file_name, call_type, count(*) AS n_calls, list(struct_pack(address := address, call_type := call_type, date_time := date_time, latitude := latitude, longitude := longitude, report_location := report_location, incident_id := incident_id) ORDER BY date_time, incident_id, address, latitude, longitude, report_location) AS calls FROM cleaned GROUP BY file_name, call_type
