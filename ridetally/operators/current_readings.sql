-- The newest message of each station and hour, if its count is usable.
SELECT *
FROM ride_readings
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id DESC) = 1 AND cnt >= 0
