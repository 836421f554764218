SELECT hour, CAST(sum(cnt) AS BIGINT) AS total_count
FROM parsed_lines
WHERE cnt IS NOT NULL AND hour IS NOT NULL
GROUP BY hour
