SELECT hour, temp_category, avg(cnt) AS avg_count
FROM parsed_lines
WHERE cnt IS NOT NULL AND hour IS NOT NULL AND temp_category IS NOT NULL
GROUP BY hour, temp_category
