SELECT
    network_id,
    CAST(year(ts) AS INTEGER) AS ride_year,
    CAST(row_number() OVER (PARTITION BY network_id, year(ts) ORDER BY sum(cnt) DESC, ts) AS INTEGER) AS place,
    ts,
    CAST(sum(cnt) AS BIGINT) AS total_count,
    count(*) AS station_count,
    avg(t1) FILTER (isfinite(t1)) AS avg_t1
FROM current_readings
GROUP BY network_id, ts
QUALIFY place <= 10
