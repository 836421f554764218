WITH forecast AS (
    SELECT
        network_id, ts,
        CASE WHEN t1 < 10 THEN 'cold' WHEN t1 <= 20 THEN 'normal' WHEN t1 IS NOT NULL THEN 'warm' END AS temp_category,
        CASE WHEN wind_speed <= 12 THEN 'no_wind' WHEN wind_speed <= 18 THEN 'windy'
             WHEN wind_speed IS NOT NULL THEN 'very_windy' END AS wind_category
    FROM weather_outlook
    QUALIFY row_number() OVER (PARTITION BY network_id, ts ORDER BY issued_at DESC, forecast_id DESC) = 1
),
matched AS (
    SELECT
        forecast.*, past.cnt,
        past.temp_category = forecast.temp_category AND past.wind_category = forecast.wind_category AS alike
    FROM forecast
    LEFT JOIN labelled_messages AS past ON past.network_id = forecast.network_id AND hour(past.ts) = hour(forecast.ts)
)
SELECT
    network_id, ts, temp_category, wind_category,
    CASE WHEN count(cnt) FILTER (alike) >= 5 THEN 'weather' WHEN count(cnt) > 0 THEN 'hour' ELSE 'none' END AS basis,
    CASE basis WHEN 'weather' THEN count(cnt) FILTER (alike) ELSE count(cnt) END AS history_rows,
    CASE basis WHEN 'weather' THEN avg(cnt) FILTER (alike) ELSE avg(cnt) END AS expected_count
FROM matched
GROUP BY network_id, ts, temp_category, wind_category
