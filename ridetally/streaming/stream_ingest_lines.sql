SELECT
    file_id,
    count(*) FILTER (bad_fields = '') AS accepted_lines,
    count(*) FILTER (bad_fields <> '') AS rejected_lines,
    CAST(coalesce(sum(cnt) FILTER (bad_fields = ''), 0) AS BIGINT) AS total_count
FROM parsed_lines
GROUP BY file_id
