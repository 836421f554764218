WITH predicted AS (
    SELECT
        network_id, cnt,
        [avg(cnt) OVER (PARTITION BY station_id, hour(ts)
                        ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         avg(cnt) OVER (PARTITION BY station_id, hour(ts), t1 < 10, t1 <= 20
                        ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         avg(cnt) OVER (PARTITION BY station_id, hour(ts), wind_speed <= 12, wind_speed <= 18
                        ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         avg(cnt) OVER (PARTITION BY station_id, hour(ts), isodow(ts)
                        ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)] AS predictions
    FROM current_readings
    WHERE t1 IS NOT NULL AND wind_speed IS NOT NULL
),
errors AS (
    SELECT
        network_id,
        unnest(['hour', 'hour_temp', 'hour_wind', 'hour_weekday']) AS method,
        unnest(predictions) - cnt AS error
    FROM predicted
    WHERE list_count(predictions) = 4
)
SELECT network_id, method, count(*) AS readings, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY network_id, method
