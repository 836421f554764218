WITH centred AS (
    SELECT station_id, ts, cnt, median(CAST(cnt AS DOUBLE)) OVER alike AS median_count
    FROM current_readings
    WINDOW alike AS (PARTITION BY station_id, hour(ts), isodow(ts) >= 6)
    QUALIFY count(*) OVER alike >= 8
),
spread AS (
    SELECT
        *,
        median(abs(cnt - median_count)) OVER (PARTITION BY station_id, hour(ts), isodow(ts) >= 6) AS median_deviation
    FROM centred
)
SELECT *, (cnt - median_count) / greatest(median_deviation, 1) AS score
FROM spread
WHERE abs(score) > 6
