WITH sent AS (
    SELECT DISTINCT reading_id, network_id, CAST(ts AS DATE) AS ride_date, is_weekend, is_holiday, season
    FROM ride_readings
    WHERE ts IS NOT NULL
),
claims AS (
    SELECT network_id, ride_date, 'is_weekend' AS field, is_weekend AS claimed,
           CAST(isodow(ride_date) >= 6 AS INTEGER) AS expected
    FROM sent
    UNION ALL
    SELECT network_id, ride_date, 'is_holiday', is_holiday,
           CAST(EXISTS (FROM holidays WHERE network_id = sent.network_id AND holiday_on = ride_date) AS INTEGER)
    FROM sent
    UNION ALL
    SELECT network_id, ride_date, 'season', season, [3, 3, 0, 0, 0, 1, 1, 1, 2, 2, 2, 3][month(ride_date)]
    FROM sent
)
SELECT
    network_id, ride_date, field, expected,
    count(*) AS messages,
    count(*) FILTER (claimed <> expected) AS wrong_count,
    count(*) FILTER (claimed IS NULL) AS null_count
FROM claims
GROUP BY network_id, ride_date, field, expected
HAVING wrong_count + null_count > 0
