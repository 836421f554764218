WITH means AS (
    SELECT
        station_id,
        CASE WHEN isodow(ts) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
        strftime(ts, '%H') AS peak_hour,
        CAST(sum(cnt) AS DOUBLE) / count(*) AS peak_avg
    FROM current_readings
    GROUP BY station_id, day_type, peak_hour
)
SELECT
    *,
    CAST(count(*) OVER whole_day AS INTEGER) AS hours_seen,
    peak_avg / nullif(sum(peak_avg) OVER whole_day, 0) AS peak_share
FROM means
WINDOW whole_day AS (PARTITION BY station_id, day_type)
QUALIFY row_number() OVER (whole_day ORDER BY peak_avg DESC, peak_hour) = 1
