SELECT
    station_id,
    count(*) AS messages,
    bool_or(stations.network_id IS NOT NULL) AS registered,
    count(*) FILTER (CAST(ts AS DATE) < opened_on) AS before_opening,
    count(*) FILTER (CAST(ts AS DATE) > closed_on) AS after_closing,
    count(*) FILTER (sent.network_id <> stations.network_id) AS other_network,
    registered AND before_opening + after_closing + other_network = 0 AS is_clean
FROM (SELECT DISTINCT reading_id, station_id, network_id, ts FROM ride_readings) AS sent
LEFT JOIN stations USING (station_id)
GROUP BY station_id
