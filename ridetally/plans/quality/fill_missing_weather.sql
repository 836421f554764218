WITH by_variable AS (
    SELECT station_id, ts, network_id, 't1' AS variable, CASE WHEN isfinite(t1) THEN t1 END AS own
    FROM current_readings
    UNION ALL
    SELECT station_id, ts, network_id, 'wind', CASE WHEN isfinite(wind_speed) THEN wind_speed END
    FROM current_readings
),
surrounded AS (
    SELECT
        *,
        median(own) OVER (PARTITION BY variable, network_id, ts) AS middle,
        max(CASE WHEN own IS NOT NULL THEN [epoch(ts), own] END) OVER (
            PARTITION BY variable, station_id ORDER BY ts) AS earlier,
        min(CASE WHEN own IS NOT NULL THEN [epoch(ts), own] END) OVER (
            PARTITION BY variable, station_id ORDER BY ts DESC) AS later
    FROM by_variable
),
filled AS (
    SELECT
        station_id, ts, variable,
        (epoch(ts) - earlier[1]) / (later[1] - earlier[1]) AS share,
        CASE WHEN own IS NOT NULL THEN 'measured' WHEN middle IS NOT NULL THEN 'network'
             WHEN later[1] - earlier[1] <= 12 * 3600 THEN 'interpolated' ELSE 'none' END AS source,
        CASE WHEN source <> 'none' THEN coalesce(own, middle, (1 - share) * earlier[2] + share * later[2]) END AS value
    FROM surrounded
)
SELECT
    station_id, ts, network_id, cnt,
    heat.value AS t1, heat.source AS t1_source, wind.value AS wind_speed, wind.source AS wind_source
FROM current_readings
JOIN (FROM filled WHERE variable = 't1') AS heat USING (station_id, ts)
JOIN (FROM filled WHERE variable = 'wind') AS wind USING (station_id, ts)
