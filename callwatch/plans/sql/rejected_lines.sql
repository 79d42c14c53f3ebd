WITH {archive_lines},
{parsed_lines}
SELECT file_name, line_no, raw_line FROM parsed_lines WHERE is_malformed
