WITH days_off AS (
    SELECT network_id, holiday_on, min(holiday_name) AS holiday_name FROM holidays GROUP BY network_id, holiday_on
),
marked AS (
    SELECT reading.network_id, station_id, ts, cnt, holiday_on, holiday_name
    FROM current_readings AS reading
    LEFT JOIN days_off ON days_off.network_id = reading.network_id AND holiday_on = CAST(ts AS DATE)
),
compared AS (
    SELECT day_off.network_id, day_off.holiday_on, day_off.holiday_name, day_off.station_id, day_off.ts, day_off.cnt,
           avg(control.cnt) AS usual
    FROM (SELECT *, unnest([-14, -7, 7, 14]) AS shift FROM marked WHERE holiday_on IS NOT NULL) AS day_off
    JOIN marked AS control
        ON control.station_id = day_off.station_id
       AND control.ts = day_off.ts + to_days(shift)
       AND control.holiday_on IS NULL
    GROUP BY ALL
)
SELECT
    network_id, holiday_on, holiday_name,
    count(*) AS readings,
    CAST(sum(cnt) AS BIGINT) AS holiday_total,
    sum(usual) AS usual_total,
    holiday_total / nullif(usual_total, 0) AS effect
FROM compared
GROUP BY network_id, holiday_on, holiday_name
