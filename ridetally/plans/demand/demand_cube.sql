WITH known AS (
    SELECT
        cnt, hour AS h, day_of_week AS d, coalesce(season, 'unknown') AS s,
        coalesce(temp_category, 'unknown') AS t, coalesce(wind_category, 'unknown') AS w
    FROM labelled_messages
)
SELECT
    coalesce(h, 'all') AS hour,
    coalesce(d, 'all') AS day_of_week,
    coalesce(s, 'all') AS season,
    coalesce(t, 'all') AS temp_category,
    coalesce(w, 'all') AS wind_category,
    count(*) AS row_count,
    CAST(sum(cnt) AS BIGINT) AS total_count,
    avg(cnt) AS avg_count
FROM known
GROUP BY CUBE (h, d, s, t, w)
HAVING count(*) > 0
