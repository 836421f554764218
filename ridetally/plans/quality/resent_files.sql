WITH files AS (
    SELECT file_id, station_id, received_at, list(line ORDER BY line_no) AS content
    FROM parsed_lines
    GROUP BY file_id, station_id, received_at
)
SELECT
    file_id, station_id,
    len(content) AS data_lines,
    first_value(file_id) OVER (same_content ORDER BY received_at, file_id) AS original_file_id,
    count(*) OVER same_content AS copies,
    row_number() OVER (same_content ORDER BY received_at, file_id) > 1 AS is_resend
FROM files
WINDOW same_content AS (PARTITION BY station_id, content)
