WITH temperatures AS (
    SELECT network_id, t1, count(*) AS n, sum(cnt) AS total, sum(CAST(cnt AS HUGEINT) * cnt) AS squares
    FROM ride_readings
    WHERE cnt IS NOT NULL AND isfinite(t1)
    GROUP BY network_id, t1
),
limits AS (
    SELECT CAST(low AS INTEGER) AS low_limit, CAST(unnest(range(low + 1, 51)) AS INTEGER) AS high_limit
    FROM range(-30, 50) AS lows(low)
),
bands AS (
    SELECT
        network_id, low_limit, high_limit,
        sum(n) AS size,
        (sum(squares) * sum(n) - sum(total) * sum(total)) / sum(n) AS scatter
    FROM temperatures, limits
    GROUP BY network_id, low_limit, high_limit, t1 < low_limit, t1 <= high_limit
),
scored AS (
    SELECT
        network_id, low_limit, high_limit,
        CAST(sum(size) AS BIGINT) AS row_count,
        count(*) AS filled_bands,
        sum(scatter) / sum(size) AS mse,
        max(mse) FILTER (low_limit = 10 AND high_limit = 20) OVER (PARTITION BY network_id) AS standard_mse,
        min(mse) FILTER (filled_bands = 3) OVER (PARTITION BY network_id) AS lowest
    FROM bands
    GROUP BY network_id, low_limit, high_limit
)
SELECT network_id, row_count, low_limit, high_limit, mse AS learned_mse, standard_mse
FROM scored
WHERE filled_bands = 3 AND mse <= lowest * (1 + 1e-13)
QUALIFY row_number() OVER (PARTITION BY network_id ORDER BY low_limit, high_limit) = 1
