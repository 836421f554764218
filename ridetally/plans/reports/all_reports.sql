WITH counted AS (
    SELECT 'count_per_hour' AS report, hour AS key1, 'all' AS key2, cnt FROM parsed_lines
    UNION ALL SELECT 'avg_per_hour_temp', hour, temp_category, cnt FROM parsed_lines
    UNION ALL SELECT 'avg_per_hour_wind', hour, wind_category, cnt FROM parsed_lines
    UNION ALL SELECT 'avg_per_day_holiday', day_of_week, is_holiday, cnt FROM parsed_lines
    UNION ALL SELECT 'avg_per_day_season', day_of_week, season, cnt FROM parsed_lines
    UNION ALL SELECT 'avg_per_month_weekend', month, is_weekend, cnt FROM parsed_lines
)
SELECT
    report, key1, key2,
    count(*) AS line_count,
    CASE WHEN report = 'count_per_hour' THEN CAST(sum(cnt) AS DOUBLE) ELSE avg(cnt) END AS result
FROM counted
WHERE key1 IS NOT NULL AND key2 IS NOT NULL AND cnt IS NOT NULL
GROUP BY report, key1, key2
