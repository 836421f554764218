SELECT
    file_id, line_no, network_id, station_id, ts, cnt, t1, t2, hum, wind_speed, weather_code,
    is_holiday, is_weekend, season_code AS season
FROM parsed_lines
WHERE bad_fields = ''
