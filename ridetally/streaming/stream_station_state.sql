SELECT
    station_id, network_id, reading_id, ts, cnt,
    CASE WHEN t1 < 10 THEN 'cold' WHEN t1 <= 20 THEN 'normal' WHEN t1 IS NOT NULL THEN 'warm' END AS temp_category,
    CASE WHEN wind_speed <= 12 THEN 'no_wind' WHEN wind_speed <= 18 THEN 'windy'
         WHEN wind_speed IS NOT NULL THEN 'very_windy' END AS wind_category
FROM ride_readings
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, reading_id DESC) = 1
