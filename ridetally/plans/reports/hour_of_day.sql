SELECT file_id, line_no, hour FROM parsed_lines
