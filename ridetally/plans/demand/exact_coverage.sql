-- The figures that approx_coverage estimates.
SELECT
    coalesce(network, 'all') AS network,
    coalesce(month, 'all') AS month,
    count(*) AS row_count,
    count(DISTINCT station_id) AS station_count,
    count(DISTINCT (station_id, ts)) AS station_hours
FROM (SELECT *, CAST(network_id AS VARCHAR) AS network, strftime(ts, '%Y-%m') AS month FROM ride_readings)
WHERE ts IS NOT NULL
GROUP BY CUBE (network, month)
