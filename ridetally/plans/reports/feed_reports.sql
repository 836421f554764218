WITH counted AS (
    SELECT 'count_per_hour' AS report, hour AS key1, 'all' AS key2, cnt FROM labelled_messages
    UNION ALL SELECT 'avg_per_hour_temp', hour, temp_category, cnt FROM labelled_messages
    UNION ALL SELECT 'avg_per_hour_wind', hour, wind_category, cnt FROM labelled_messages
    UNION ALL SELECT 'avg_per_day_holiday', day_of_week, CAST(is_holiday AS VARCHAR), cnt FROM labelled_messages
    UNION ALL SELECT 'avg_per_day_season', day_of_week, season, cnt FROM labelled_messages
    UNION ALL SELECT 'avg_per_month_weekend', month, CAST(is_weekend AS VARCHAR), cnt FROM labelled_messages
)
SELECT report, key1, key2, count(*) AS row_count, CAST(sum(cnt) AS BIGINT) AS total_count, avg(cnt) AS avg_count
FROM counted
WHERE key2 IS NOT NULL
GROUP BY report, key1, key2
