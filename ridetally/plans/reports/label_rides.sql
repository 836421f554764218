SELECT file_id, line_no, cnt, hour, month, day_of_week, temp_category, wind_category, season
FROM parsed_lines
