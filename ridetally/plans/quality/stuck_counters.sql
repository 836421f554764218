WITH marked AS (
    SELECT
        station_id, ts, cnt,
        CASE WHEN lag(cnt) OVER series = cnt AND lag(ts) OVER series = ts - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins
    FROM current_readings
    WINDOW series AS (PARTITION BY station_id ORDER BY ts)
)
SELECT
    station_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS run_hours, cnt,
    CASE WHEN cnt = 0 THEN 'dead' ELSE 'stuck' END AS fault
FROM (SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY ts) AS run FROM marked)
GROUP BY station_id, run, cnt
HAVING count(*) >= 8
