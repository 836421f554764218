SELECT file_id, line_no, wind_category FROM parsed_lines
