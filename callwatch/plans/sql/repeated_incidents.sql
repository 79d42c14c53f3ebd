WITH {archive_lines},
{parsed_lines}
, cleaned AS (SELECT * REPLACE (translate(call_type, '"-|,', '') AS call_type) FROM parsed_lines WHERE NOT is_malformed)
SELECT incident_id, count(*) AS n_calls, count(DISTINCT call_type) AS n_types, count(DISTINCT file_name) AS n_files FROM cleaned WHERE incident_id <> '' GROUP BY incident_id HAVING count(*) >= 2
