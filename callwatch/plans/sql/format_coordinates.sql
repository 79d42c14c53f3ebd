WITH {archive_lines},
{parsed_lines}
SELECT file_name, line_no, CASE WHEN longitude = '' THEN '0.0000' WHEN regexp_full_match(regexp_replace(longitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN printf('%.4f', round(CAST(regexp_replace(longitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)::DOUBLE, 4)) END AS lon_printed, CASE WHEN latitude = '' THEN '0.0000' WHEN regexp_full_match(regexp_replace(latitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN printf('%.4f', round(CAST(regexp_replace(latitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT)::DOUBLE, 4)) END AS lat_printed FROM parsed_lines WHERE NOT is_malformed
