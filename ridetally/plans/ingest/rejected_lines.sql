SELECT file_id, line_no, station_id, line, CAST(len(parts) AS INTEGER) AS field_count, bad_fields
FROM parsed_lines
WHERE bad_fields <> ''
