WITH firsts AS (
    SELECT
        network_id,
        ['cnt', 't1', 't2', 'hum', 'wind_speed'] AS names,
        [cnt, t1, t2, hum, wind_speed] AS measured,
        unnest(range(1, 5)) AS i
    FROM ride_readings
),
pairs AS (
    SELECT
        network_id, names[i] AS variable_a, names[j] AS variable_b,
        CASE WHEN isfinite(measured[i]) AND isfinite(measured[j]) THEN measured[i] END AS a,
        CASE WHEN a IS NOT NULL THEN measured[j] END AS b
    FROM (SELECT *, unnest(range(i + 1, 6)) AS j FROM firsts)
)
SELECT
    network_id, variable_a, variable_b,
    count(a) AS row_count,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM pairs
GROUP BY network_id, variable_a, variable_b
