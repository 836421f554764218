SELECT file_id, line_no, temp_category FROM parsed_lines
