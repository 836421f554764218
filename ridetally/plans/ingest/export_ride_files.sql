SELECT
    station_id, ts, network_id,
    concat_ws(',', strftime(ts, '%Y-%m-%d %H:%M:%S'), cnt, array_to_string(list_transform(
        [t1, t2, hum, wind_speed, weather_code, is_holiday, is_weekend, season],
        lambda value: CASE WHEN isfinite(value)
            THEN CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 1)) AS VARCHAR) ELSE '' END), ',')) AS line
FROM current_readings
