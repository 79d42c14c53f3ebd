WITH header AS (SELECT header_line AS h FROM monitor_settings WHERE monitor_name = 'archive_batch'),
source_lines AS (SELECT file_name, line_no, value, value IS NOT DISTINCT FROM (SELECT h FROM header) AS is_header FROM call_lines),
{parsed_lines}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE is_header) AS n_header,
       count(*) FILTER (WHERE NOT is_header AND NOT is_malformed) AS n_calls,
       count(*) FILTER (WHERE NOT is_header AND is_malformed) AS n_rejected,
       coalesce(bool_or(line_no = 1 AND is_header), false) AS starts_with_header
FROM parsed_lines GROUP BY file_name
