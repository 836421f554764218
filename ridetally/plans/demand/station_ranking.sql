WITH months AS (
    SELECT
        station_id,
        CAST(date_trunc('month', ts) AS DATE) AS month_start,
        stations.network_id,
        station_name,
        CAST(sum(cnt) AS BIGINT) AS total_count,
        total_count / (docks * count(*)) AS rides_per_dock_hour
    FROM current_readings JOIN stations USING (station_id)
    WHERE docks > 0
    GROUP BY station_id, month_start, stations.network_id, station_name, docks
)
SELECT *, CAST(rank() OVER (PARTITION BY network_id, month_start ORDER BY rides_per_dock_hour DESC) AS INTEGER) AS place
FROM months
