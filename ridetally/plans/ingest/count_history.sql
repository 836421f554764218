WITH claims AS (
    SELECT
        station_id, ts, received_at AS known_at, 'feed' AS origin, NULL AS issued_at, reading_id AS claim_id,
        CASE WHEN cnt >= 0 THEN cnt END AS cnt
    FROM ride_readings
    WHERE ts IS NOT NULL
    UNION
    SELECT station_id, ts, issued_at, 'correction', issued_at, correction_id, CASE WHEN kind = 'set' THEN cnt END
    FROM count_corrections
    WHERE kind = 'delete' OR (kind = 'set' AND cnt >= 0)
),
instants AS (
    SELECT DISTINCT station_id, ts, known_at AS valid_from FROM claims
),
states AS (
    SELECT station_id, ts, valid_from, origin, cnt
    FROM instants JOIN claims USING (station_id, ts)
    WHERE known_at <= valid_from
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ts, valid_from ORDER BY issued_at DESC NULLS LAST, claim_id DESC) = 1
),
changes AS (
    FROM states QUALIFY cnt IS DISTINCT FROM lag(cnt) OVER (PARTITION BY station_id, ts ORDER BY valid_from)
)
SELECT
    station_id, ts,
    CAST(count(cnt) OVER in_order AS INTEGER) AS version,
    cnt, origin, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY station_id, ts ORDER BY valid_from)
QUALIFY cnt IS NOT NULL
