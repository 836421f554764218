WITH steps AS (
    SELECT station_id, ts, cnt, lead(cnt) OVER series AS next_cnt, date_diff('hour', ts, lead(ts) OVER series) AS apart
    FROM current_readings
    WINDOW series AS (PARTITION BY station_id ORDER BY ts)
)
SELECT station_id, ts, CAST(cnt AS DOUBLE) AS rides, false AS is_filled
FROM steps
UNION ALL
SELECT station_id, ts + to_hours(step), (cnt * (apart - step) + next_cnt * step) / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM steps WHERE apart BETWEEN 2 AND 7)
