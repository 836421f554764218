SELECT
    station_id, ts, reading_id, network_id, cnt, received_at,
    min(received_at) OVER same_hour AS first_received_at,
    count(DISTINCT reading_id) OVER same_hour AS versions,
    count(*) OVER same_hour AS deliveries
FROM ride_readings
WHERE ts IS NOT NULL
WINDOW same_hour AS (PARTITION BY station_id, ts)
QUALIFY row_number() OVER (same_hour ORDER BY reading_id DESC) = 1
