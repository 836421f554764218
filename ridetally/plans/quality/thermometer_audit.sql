WITH compared AS (
    SELECT
        station_id,
        thousandths / 1000 AS own,
        CASE WHEN count(*) OVER other_stations >= 2 THEN avg(thousandths) OVER other_stations / 1000 END AS others
    FROM (
        SELECT *, CAST(floor(t1 * 1000 + 0.5) AS BIGINT) AS thousandths
        FROM current_readings
        WHERE isfinite(t1) AND abs(t1) < 100
    )
    WINDOW other_stations AS (
        PARTITION BY network_id, ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT
    station_id,
    count(*) AS measured_hours,
    count(others) AS compared_hours,
    avg(own - others) AS bias,
    avg(abs(own - others)) AS mean_gap,
    count(*) FILTER ((own < 10) <> (others < 10) OR (own <= 20) <> (others <= 20)) AS other_class_hours
FROM compared
GROUP BY station_id
