WITH editions AS (
    SELECT DISTINCT CAST(date_trunc('quarter', received_at) AS DATE) AS edition FROM ride_lines
)
SELECT edition, hour, temp_category, count(*) AS line_count, avg(cnt) AS avg_count
FROM parsed_lines JOIN editions ON date_trunc('quarter', received_at) <= edition
WHERE cnt IS NOT NULL AND hour IS NOT NULL AND temp_category IS NOT NULL
GROUP BY edition, hour, temp_category
