WITH readings AS (
    SELECT DISTINCT * FROM labelled_messages SEMI JOIN current_readings USING (reading_id)
),
counted AS (
    SELECT 'avg_per_hour_temp' AS report, hour AS key1, temp_category AS key2, station_id, cnt FROM readings
    UNION ALL SELECT 'avg_per_hour_wind', hour, wind_category, station_id, cnt FROM readings
    UNION ALL SELECT 'avg_per_day_holiday', day_of_week, CAST(is_holiday AS VARCHAR), station_id, cnt FROM readings
    UNION ALL SELECT 'avg_per_day_season', day_of_week, season, station_id, cnt FROM readings
    UNION ALL SELECT 'avg_per_month_weekend', month, CAST(is_weekend AS VARCHAR), station_id, cnt FROM readings
),
stations AS (
    SELECT report, key1, key2, mean, count(*) AS readings, sum(cnt - mean) AS excess
    FROM (SELECT *, avg(cnt) OVER (PARTITION BY report, key1, key2) AS mean FROM counted WHERE key2 IS NOT NULL)
    GROUP BY report, key1, key2, mean, station_id
)
SELECT
    report, key1, key2,
    count(*) AS station_count,
    CAST(sum(readings) AS BIGINT) AS readings,
    mean AS avg_count,
    sqrt(sum(excess * excess) * count(*) / nullif(count(*) - 1, 0)) / sum(readings) AS std_error
FROM stations
GROUP BY report, key1, key2, mean
