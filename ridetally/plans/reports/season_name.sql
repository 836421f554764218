SELECT file_id, line_no, season FROM parsed_lines
