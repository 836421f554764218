WITH grid AS (
    SELECT network_id, printf('%02d', unnest(range(24))) AS hour
    FROM (SELECT DISTINCT network_id FROM labelled_messages)
)
SELECT
    network_id, hour,
    count(cnt) AS row_count,
    avg(cnt) FILTER (day_of_week = 'Monday') AS monday,
    avg(cnt) FILTER (day_of_week = 'Tuesday') AS tuesday,
    avg(cnt) FILTER (day_of_week = 'Wednesday') AS wednesday,
    avg(cnt) FILTER (day_of_week = 'Thursday') AS thursday,
    avg(cnt) FILTER (day_of_week = 'Friday') AS friday,
    avg(cnt) FILTER (day_of_week = 'Saturday') AS saturday,
    avg(cnt) FILTER (day_of_week = 'Sunday') AS sunday
FROM grid LEFT JOIN labelled_messages USING (network_id, hour)
GROUP BY network_id, hour
