WITH sent AS (
    SELECT DISTINCT
        reading_id, station_id, ts, cnt,
        CAST(ts AS DATE) AS ride_date,
        received_at >= date_trunc('day', ts) + INTERVAL 48 HOURS AS is_late
    FROM ride_readings
    WHERE ts IS NOT NULL
),
judged AS (
    SELECT
        *,
        NOT is_late AND cnt >= 0 AND reading_id = max(reading_id) OVER (PARTITION BY station_id, ts, is_late) AS counts
    FROM sent
)
SELECT
    station_id, ride_date,
    count(*) FILTER (counts) AS hours_counted,
    CAST(coalesce(sum(cnt) FILTER (counts), 0) AS BIGINT) AS total_count,
    count(*) FILTER (is_late) AS late_messages
FROM judged
GROUP BY station_id, ride_date
