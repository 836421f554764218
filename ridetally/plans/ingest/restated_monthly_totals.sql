SELECT
    station_id,
    CAST(date_trunc('month', ts) AS DATE) AS month_start,
    count(*) FILTER (cnt_before IS DISTINCT FROM cnt_after) AS changed_hours,
    CAST(coalesce(sum(cnt_before), 0) AS BIGINT) AS total_before,
    CAST(coalesce(sum(cnt_after), 0) AS BIGINT) AS total_after
FROM corrected_hours
GROUP BY station_id, month_start
HAVING changed_hours > 0
