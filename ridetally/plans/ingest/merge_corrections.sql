SELECT
    station_id, ts, cnt_after AS cnt,
    CASE WHEN correction_id IS NULL THEN 'feed' WHEN cnt_before IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
    correction_id
FROM corrected_hours
WHERE cnt_after IS NOT NULL
