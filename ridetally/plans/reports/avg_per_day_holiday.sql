SELECT day_of_week, is_holiday, avg(cnt) AS avg_count
FROM parsed_lines
WHERE cnt IS NOT NULL AND day_of_week IS NOT NULL AND is_holiday IS NOT NULL
GROUP BY day_of_week, is_holiday
