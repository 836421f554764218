SELECT station_id, ts, cnt, file_id, line_no, received_at
FROM parsed_lines
WHERE ts IS NOT NULL AND cnt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
