SELECT file_name, value FROM call_lines
