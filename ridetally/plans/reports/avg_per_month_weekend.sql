SELECT month, is_weekend, avg(cnt) AS avg_count
FROM parsed_lines
WHERE cnt IS NOT NULL AND month IS NOT NULL AND is_weekend IS NOT NULL
GROUP BY month, is_weekend
