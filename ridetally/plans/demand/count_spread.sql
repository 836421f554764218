SELECT
    hour, temp_category,
    count(*) AS row_count,
    avg(cnt) AS avg_count,
    stddev_samp(cnt) AS std_dev,
    quantile_cont(CAST(cnt AS DOUBLE), 0.25) AS p25,
    quantile_cont(CAST(cnt AS DOUBLE), 0.5) AS p50,
    quantile_cont(CAST(cnt AS DOUBLE), 0.75) AS p75
FROM labelled_messages
WHERE t1 IS NOT NULL
GROUP BY hour, temp_category
