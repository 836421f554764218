-- Every message with an hour and a count, with the labels that the reports group by.
SELECT
    * REPLACE (CASE season WHEN 0 THEN 'spring' WHEN 1 THEN 'summer'
                           WHEN 2 THEN 'fall' WHEN 3 THEN 'winter' END AS season),
    strftime(ts, '%H') AS hour,
    strftime(ts, '%m') AS month,
    dayname(ts) AS day_of_week,
    CASE WHEN t1 < 10 THEN 'cold' WHEN t1 <= 20 THEN 'normal' WHEN t1 IS NOT NULL THEN 'warm' END AS temp_category,
    CASE WHEN wind_speed <= 12 THEN 'no_wind' WHEN wind_speed <= 18 THEN 'windy'
         WHEN wind_speed IS NOT NULL THEN 'very_windy' END AS wind_category
FROM ride_readings
WHERE ts IS NOT NULL AND cnt IS NOT NULL
