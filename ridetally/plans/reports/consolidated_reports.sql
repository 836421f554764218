WITH filed AS (
    SELECT
        station_id, ts, cnt, t1, wind_speed,
        CASE numbers[8] WHEN 0 THEN 0 WHEN 1 THEN 1 END AS is_holiday,
        CASE numbers[9] WHEN 0 THEN 0 WHEN 1 THEN 1 END AS is_weekend,
        season_code AS season
    FROM parsed_lines
    WHERE ts IS NOT NULL AND cnt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
),
uncounted AS (
    SELECT station_id, ts, cnt, t1, wind_speed, is_holiday, is_weekend, season
    FROM ride_readings ANTI JOIN current_readings USING (station_id, ts)
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id DESC) = 1
),
reported AS (
    SELECT station_id, ts, cnt, t1, wind_speed, is_holiday, is_weekend, season FROM current_readings
    UNION ALL SELECT * FROM filed ANTI JOIN current_readings USING (station_id, ts)
    UNION ALL SELECT * FROM uncounted ANTI JOIN filed USING (station_id, ts)
),
hours AS (
    SELECT * REPLACE (CASE WHEN correction_id IS NULL THEN cnt ELSE cnt_after END AS cnt), strftime(ts, '%H') AS hour
    FROM reported FULL JOIN corrected_hours USING (station_id, ts)
    WHERE correction_id IS NOT NULL OR reported.cnt < 2147483647
),
counted AS (
    SELECT 'count_per_hour' AS report, hour AS key1, 'all' AS key2, cnt FROM hours
    UNION ALL SELECT 'avg_per_hour_temp', hour,
        CASE WHEN t1 < 10 THEN 'cold' WHEN t1 <= 20 THEN 'normal' WHEN t1 IS NOT NULL THEN 'warm' END, cnt FROM hours
    UNION ALL SELECT 'avg_per_hour_wind', hour,
        CASE WHEN wind_speed <= 12 THEN 'no_wind' WHEN wind_speed <= 18 THEN 'windy'
             WHEN wind_speed IS NOT NULL THEN 'very_windy' END, cnt FROM hours
    UNION ALL SELECT 'avg_per_day_holiday', dayname(ts), CAST(is_holiday AS VARCHAR), cnt FROM hours
    UNION ALL SELECT 'avg_per_day_season', dayname(ts),
        CASE season WHEN 0 THEN 'spring' WHEN 1 THEN 'summer'
                    WHEN 2 THEN 'fall' WHEN 3 THEN 'winter' END, cnt FROM hours
    UNION ALL SELECT 'avg_per_month_weekend', strftime(ts, '%m'), CAST(is_weekend AS VARCHAR), cnt FROM hours
)
SELECT report, key1, key2, count(*) AS row_count, CAST(sum(cnt) AS BIGINT) AS total_count, avg(cnt) AS avg_count
FROM counted
WHERE key2 IS NOT NULL AND cnt >= 0
GROUP BY report, key1, key2
