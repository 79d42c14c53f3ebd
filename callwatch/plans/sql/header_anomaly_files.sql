WITH header AS (SELECT header_line AS h FROM monitor_settings WHERE monitor_name = 'archive_batch'),
per_file AS (
    SELECT file_name, max(value) FILTER (WHERE line_no = 1) AS first_line,
           count(*) FILTER (WHERE line_no > 1 AND value IS NOT DISTINCT FROM (SELECT h FROM header)) AS extra_headers,
           coalesce(bool_or(line_no = 1 AND value IS NOT DISTINCT FROM (SELECT h FROM header)), false) AS starts
    FROM call_lines GROUP BY file_name
)
SELECT file_name, first_line, extra_headers FROM per_file WHERE NOT starts OR extra_headers > 0
