WITH months AS (
    SELECT
        network_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, is_weekend,
        count(*) AS row_count, avg(cnt) AS avg_count
    FROM labelled_messages
    WHERE is_weekend IS NOT NULL
    GROUP BY network_id, month_start, is_weekend
)
SELECT months.*, earlier.avg_count AS prior_avg_count, months.avg_count / nullif(earlier.avg_count, 0) AS ratio
FROM months
LEFT JOIN months AS earlier
    ON earlier.network_id = months.network_id
   AND earlier.is_weekend = months.is_weekend
   AND earlier.month_start + INTERVAL 1 YEAR = months.month_start
