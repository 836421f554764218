WITH sent AS (
    SELECT DISTINCT reading_id, network_id, hour, temp_category, wind_category, cnt FROM labelled_messages
)
SELECT network_id, report, hour, category, count(*) AS messages, avg(cnt) AS avg_count
FROM (
    SELECT network_id, 'temp' AS report, hour, temp_category AS category, cnt FROM sent
    UNION ALL
    SELECT network_id, 'wind', hour, wind_category, cnt FROM sent
)
WHERE category IS NOT NULL
GROUP BY network_id, report, hour, category
