SELECT hour, wind_category, avg(cnt) AS avg_count
FROM parsed_lines
WHERE cnt IS NOT NULL AND hour IS NOT NULL AND wind_category IS NOT NULL
GROUP BY hour, wind_category
