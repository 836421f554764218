WITH pauses AS (
    SELECT
        station_id,
        received_at AS last_heard_at,
        lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS heard_again_at,
        epoch_us(coalesce(heard_again_at, max(received_at) OVER ())) - epoch_us(received_at) AS micros
    FROM (SELECT DISTINCT station_id, received_at FROM ride_readings)
)
SELECT station_id, last_heard_at, heard_again_at, micros // 1000000 AS silent_seconds
FROM pauses
WHERE micros > 21600000000
