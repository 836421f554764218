SELECT file_id, line_no, month FROM parsed_lines
