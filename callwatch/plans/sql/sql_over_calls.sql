WITH {archive_lines},
{parsed_lines}
SELECT call_type FROM parsed_lines
