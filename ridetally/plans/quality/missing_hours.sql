SELECT
    station_id,
    ts + INTERVAL 1 HOUR AS gap_start,
    lead(ts) OVER series - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', ts, lead(ts) OVER series) - 1 AS gap_hours,
    cnt AS cnt_before,
    lead(cnt) OVER series AS cnt_after
FROM current_readings
WINDOW series AS (PARTITION BY station_id ORDER BY ts)
QUALIFY gap_hours > 0
