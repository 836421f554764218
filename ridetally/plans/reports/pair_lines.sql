SELECT row_number() OVER (ORDER BY hour) AS line_no, '(' || hour || ',' || sum(cnt) || ')' AS line
FROM parsed_lines
WHERE cnt IS NOT NULL AND hour IS NOT NULL
GROUP BY hour
