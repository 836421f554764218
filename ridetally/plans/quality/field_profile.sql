WITH cells AS (
    SELECT network_id, CAST(field_no AS INTEGER) AS field_no, parts[field_no + 1] AS value
    FROM (SELECT network_id, parts, unnest(range(10)) AS field_no FROM parsed_lines)
),
tops AS (
    SELECT network_id, field_no, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value <> ''
    GROUP BY network_id, field_no, value
    QUALIFY row_number() OVER (PARTITION BY network_id, field_no ORDER BY count(*) DESC, value) = 1
)
SELECT
    network_id, field_no,
    count(*) AS line_count,
    count(*) FILTER (value IS NULL) AS absent_count,
    count(*) FILTER (value = '') AS empty_count,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    top_value, top_count,
    CAST(max(length(nullif(value, ''))) AS INTEGER) AS max_length
FROM cells LEFT JOIN tops USING (network_id, field_no)
GROUP BY network_id, field_no, top_value, top_count
