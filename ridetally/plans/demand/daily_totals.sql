WITH days AS (
    SELECT
        network_id,
        CAST(ts AS DATE) AS ride_date,
        CAST(sum(cnt) AS BIGINT) AS total_count,
        count(DISTINCT station_id) AS station_count,
        count(*) AS readings
    FROM current_readings
    GROUP BY network_id, ride_date
)
SELECT
    *,
    avg(total_count) OVER (PARTITION BY network_id ORDER BY ride_date RANGE INTERVAL 6 DAYS PRECEDING) AS avg_7_days,
    CAST(sum(total_count) OVER (PARTITION BY network_id, year(ride_date) ORDER BY ride_date) AS BIGINT) AS year_to_date
FROM days
