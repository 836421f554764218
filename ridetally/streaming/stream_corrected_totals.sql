SELECT strftime(ts, '%H') AS hour, count(*) AS readings, CAST(sum(cnt_after) AS BIGINT) AS total_count
FROM corrected_hours
WHERE cnt_after IS NOT NULL
GROUP BY hour
