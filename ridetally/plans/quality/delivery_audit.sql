WITH received AS (
    SELECT file_id, count(*) AS lines FROM ride_lines GROUP BY file_id
),
coverage AS (
    SELECT
        file_id,
        24 * (period_end - period_start + 1) AS expected_hours,
        count(DISTINCT date_trunc('hour', ts))
            FILTER (CAST(ts AS DATE) BETWEEN period_start AND period_end) AS found_hours,
        count(*) FILTER (CAST(ts AS DATE) NOT BETWEEN period_start AND period_end) AS outside_lines
    FROM ride_files LEFT JOIN parsed_lines USING (file_id)
    WHERE period_end >= period_start
    GROUP BY file_id, period_start, period_end
)
SELECT
    file_id,
    CASE WHEN lines IS NULL THEN 'missing'
         WHEN file_name IS NULL THEN 'unannounced'
         WHEN expected_hours IS NULL THEN 'no_period'
         WHEN found_hours < expected_hours THEN 'incomplete'
         ELSE 'complete' END AS status,
    coalesce(lines, 0) AS line_count,
    expected_hours, found_hours, outside_lines
FROM received FULL JOIN ride_files USING (file_id) LEFT JOIN coverage USING (file_id)
