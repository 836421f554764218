WITH unwrapped AS (
    SELECT
        *,
        CASE WHEN contains(split_part(line, ',', 1), ';') THEN ';' ELSE ',' END AS mark,
        string_split(line, mark) AS raw,
        list_transform(raw[1:10], lambda part: replace(trim(part, ' "'), ',', '.')) AS bare,
        TRY_CAST(regexp_extract(bare[1], '^(\d\d?)/\d\d?/\d{4}', 1) AS INTEGER) AS first_number,
        TRY_CAST(regexp_extract(bare[1], '^\d\d?/(\d\d?)/\d{4}', 1) AS INTEGER) AS second_number
    FROM parsed_lines
    WHERE bad_fields <> ''
),
file_orders AS (
    SELECT file_id, max(first_number) > 12 AS day_first, max(second_number) > 12 AS month_first
    FROM unwrapped
    GROUP BY file_id
),
dated AS (
    SELECT
        *,
        CASE WHEN first_number > 12 OR first_number = second_number OR (day_first AND NOT month_first)
             THEN regexp_replace(bare[1], '^(\d\d?)/(\d\d?)/(\d{4})', '\3-\2-\1')
             WHEN second_number > 12 OR (month_first AND NOT day_first)
             THEN regexp_replace(bare[1], '^(\d\d?)/(\d\d?)/(\d{4})', '\3-\1-\2')
             ELSE bare[1]
        END AS dashed,
        regexp_extract(dashed, '^(\d{4})-(\d\d?)-(\d\d?)(?:T| +)(.*)', ['y', 'm', 'd', 'clock']) AS day,
        regexp_extract(day['clock'], '^([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d))?$', ['h', 'm', 's']) AS clock
    FROM unwrapped JOIN file_orders USING (file_id)
),
respelt AS (
    SELECT
        *,
        [
            format('{}-{:0>2}-{:0>2} {:0>2}:{:0>2}:{:0>2}', day.y, day.m, day.d, clock.h, clock.m, clock.s),
            replace(bare[2], '−', '-'),
            regexp_replace(replace(bare[3], '−', '-'), '°C$', ''),
            regexp_replace(replace(bare[4], '−', '-'), '°C$', '')
        ] || bare[5:9] || [
            coalesce(CAST(list_position(['spring', 'summer', 'fall', 'winter'], bare[10]) - 1 AS VARCHAR), bare[10])
        ] AS mended,
        list_transform(mended, lambda part: regexp_full_match(
            part, '[ \t]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)[ \t]*')) AS is_number
    FROM dated
    WHERE len(bare) = 10 AND clock.h <> '' AND day.y <> '0000'
)
SELECT
    file_id, line_no, network_id, station_id, received_at,
    array_to_string(mended, ',')
        || CASE WHEN len(raw) > 10 THEN ',' || line[length(array_to_string(raw[1:10], ',')) + 2:] ELSE '' END AS line,
    line AS original_line,
    bad_fields
FROM respelt
WHERE TRY_CAST(mended[1] AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(mended[2], '[+-]?\d+') AND TRY_CAST(mended[2] AS INTEGER) IS NOT NULL
  AND is_number[3] AND is_number[6] AND mended[8] <> '' AND mended[9] <> ''
  AND is_number[10] AND TRY_CAST(mended[10] AS DOUBLE) > -1 AND TRY_CAST(mended[10] AS DOUBLE) < 4
