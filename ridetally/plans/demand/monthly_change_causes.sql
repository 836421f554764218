WITH station_months AS (
    SELECT
        network_id, station_id,
        CAST(date_trunc('month', ts) AS DATE) AS month_start,
        count(*) AS hours,
        sum(cnt) AS total
    FROM current_readings
    GROUP BY ALL
),
prior_months AS (
    SELECT
        network_id, station_id,
        CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start,
        hours AS prior_hours,
        total AS prior_total
    FROM station_months
)
SELECT
    network_id, month_start,
    CAST(coalesce(sum(prior_total), 0) AS BIGINT) AS prior_total,
    CAST(coalesce(sum(total), 0) AS BIGINT) AS total_count,
    CAST(coalesce(sum(total) FILTER (prior_hours IS NULL), 0) AS BIGINT) AS from_new_stations,
    CAST(coalesce(-sum(prior_total) FILTER (hours IS NULL), 0) AS BIGINT) AS from_lost_stations,
    coalesce(sum((hours - prior_hours) * (prior_total / prior_hours)), 0) AS from_hours_reported,
    coalesce(sum(hours * (total / hours - prior_total / prior_hours)), 0) AS from_demand
FROM station_months FULL JOIN prior_months USING (network_id, station_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM station_months)
GROUP BY network_id, month_start
