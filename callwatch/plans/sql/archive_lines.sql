-- The archive lines that are not the archive_batch header.
source_lines AS (
    SELECT file_name, file_time, line_no, value
    FROM call_lines
    WHERE value IS DISTINCT FROM (SELECT header_line FROM monitor_settings WHERE monitor_name = 'archive_batch')
)
