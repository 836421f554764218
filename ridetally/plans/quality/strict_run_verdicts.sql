WITH needs AS (
    SELECT file_id, line_no, cnt, 'count_per_hour' AS job, hour AS labels FROM parsed_lines
    UNION ALL SELECT file_id, line_no, cnt, 'avg_per_hour_temp', hour || temp_category FROM parsed_lines
    UNION ALL SELECT file_id, line_no, cnt, 'avg_per_hour_wind', hour || wind_category FROM parsed_lines
    UNION ALL SELECT file_id, line_no, cnt, 'avg_per_day_holiday', day_of_week || is_holiday FROM parsed_lines
    UNION ALL SELECT file_id, line_no, cnt, 'avg_per_day_season', day_of_week || season FROM parsed_lines
    UNION ALL SELECT file_id, line_no, cnt, 'avg_per_month_weekend', month || is_weekend FROM parsed_lines
),
runs AS (
    SELECT DISTINCT file_id, unnest(['count_per_hour', 'avg_per_hour_temp', 'avg_per_hour_wind',
        'avg_per_day_holiday', 'avg_per_day_season', 'avg_per_month_weekend']) AS job
    FROM ride_lines
)
SELECT file_id, job, count(line_no) = 0 AS passes, count(line_no) AS bad_lines, min(line_no) AS first_bad_line
FROM runs LEFT JOIN (SELECT * FROM needs WHERE cnt IS NULL OR labels IS NULL) USING (file_id, job)
GROUP BY file_id, job
