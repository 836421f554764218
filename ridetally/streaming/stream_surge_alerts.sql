SELECT
    station_id, ts, cnt,
    CAST(count(*) OVER history AS INTEGER) AS history_days,
    avg(cnt) OVER history AS usual_count
FROM current_readings
WINDOW history AS (
    PARTITION BY station_id, hour(ts) ORDER BY ts
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_days >= 4 AND cnt >= 20 AND CAST(cnt AS BIGINT) * history_days > 3 * sum(cnt) OVER history
