SELECT
    temp_category, wind_category, weather_code,
    count(*) AS row_count,
    CAST(sum(cnt) AS BIGINT) AS total_count,
    sum(usual) AS usual_total,
    total_count / nullif(usual_total, 0) AS effect
FROM (SELECT *, avg(cnt) OVER (PARTITION BY station_id, hour, isodow(ts) >= 6) AS usual FROM labelled_messages)
WHERE t1 IS NOT NULL AND wind_speed IS NOT NULL AND weather_code IS NOT NULL
GROUP BY temp_category, wind_category, weather_code
