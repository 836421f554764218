-- Every line that is neither empty nor a header, with its fields, typed values and labels.
WITH split AS (
    SELECT *, string_split(line, ',') AS parts
    FROM ride_lines
    WHERE line <> '' AND NOT starts_with(line, 'timestamp')
),
typed AS (
    SELECT
        *,
        list_transform(parts[1:10], lambda part: CASE
            WHEN regexp_full_match(part, '[ \t]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)[ \t]*')
            THEN CAST(trim(part, ' ' || chr(9)) AS DOUBLE) END) AS numbers,
        CASE WHEN regexp_full_match(parts[2], '[+-]?\d+') THEN TRY_CAST(parts[2] AS INTEGER) END AS cnt,
        CASE WHEN regexp_full_match(parts[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND NOT starts_with(line, '0000')
             THEN TRY_CAST(parts[1] AS TIMESTAMP) END AS ts,
        CASE WHEN NOT starts_with(line, '0000')
             THEN TRY_CAST(regexp_extract(parts[1], '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) END AS ride_date
    FROM split
),
named AS (
    SELECT
        *,
        numbers[3] AS t1, numbers[4] AS t2, numbers[5] AS hum,
        numbers[6] AS wind_speed, numbers[7] AS weather_code,
        nullif(parts[8], '') AS is_holiday,
        nullif(parts[9], '') AS is_weekend,
        CASE WHEN numbers[10] > -1 AND numbers[10] < 4 THEN CAST(trunc(numbers[10]) AS INTEGER) END AS season_code
    FROM typed
)
SELECT
    *,
    nullif(split_part(split_part(parts[1], ' ', 2), ':', 1), '') AS hour,
    nullif(split_part(parts[1], '-', 2), '') AS month,
    dayname(ride_date) AS day_of_week,
    CASE WHEN t1 < 10 THEN 'cold' WHEN t1 <= 20 THEN 'normal' WHEN t1 IS NOT NULL THEN 'warm' END AS temp_category,
    CASE WHEN wind_speed <= 12 THEN 'no_wind' WHEN wind_speed <= 18 THEN 'windy'
         WHEN wind_speed IS NOT NULL THEN 'very_windy' END AS wind_category,
    ['spring', 'summer', 'fall', 'winter'][season_code + 1] AS season,
    concat_ws(',',
        CASE WHEN ts IS NULL THEN 'timestamp' END,
        CASE WHEN cnt IS NULL THEN 'cnt' END,
        CASE WHEN t1 IS NULL THEN 't1' END,
        CASE WHEN wind_speed IS NULL THEN 'wind_speed' END,
        CASE WHEN is_holiday IS NULL THEN 'is_holiday' END,
        CASE WHEN is_weekend IS NULL THEN 'is_weekend' END,
        CASE WHEN season_code IS NULL THEN 'season' END) AS bad_fields
FROM named
