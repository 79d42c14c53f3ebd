WITH {archive_lines}
SELECT file_name, line_no, value FROM source_lines
