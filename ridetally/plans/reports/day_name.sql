SELECT file_id, line_no, day_of_week FROM parsed_lines
