SELECT
    network_id,
    CAST(date_trunc('month', received_at) AS DATE) AS month_start,
    count(*) AS messages,
    count(*) FILTER (received_at < hour_end) AS early_messages,
    count(*) FILTER (received_at >= date_trunc('day', ts) + INTERVAL 48 HOURS) AS late_messages,
    avg(CAST(received_at <= hour_end + INTERVAL 1 HOUR AS INTEGER)) AS within_1_hour,
    avg(CAST(received_at <= hour_end + INTERVAL 6 HOURS AS INTEGER)) AS within_6_hours,
    avg(CAST(received_at <= hour_end + INTERVAL 1 DAY AS INTEGER)) AS within_1_day,
    avg(CAST(received_at <= hour_end + INTERVAL 7 DAYS AS INTEGER)) AS within_7_days
FROM (SELECT DISTINCT ON (reading_id) *, ts + INTERVAL 1 HOUR AS hour_end FROM ride_readings WHERE ts IS NOT NULL)
GROUP BY network_id, month_start
