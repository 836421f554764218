-- Every hour with a reading or a valid correction: its count before and after, null where it has none.
WITH winners AS (
    SELECT *
    FROM count_corrections
    WHERE kind = 'delete' OR (kind = 'set' AND cnt >= 0)
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT
    station_id, ts, correction_id,
    reading.cnt AS cnt_before,
    CASE kind WHEN 'set' THEN winners.cnt WHEN 'delete' THEN NULL ELSE reading.cnt END AS cnt_after
FROM current_readings AS reading FULL JOIN winners USING (station_id, ts)
