SELECT network_id, hour, network_name, CAST(sum(cnt) AS BIGINT) AS total_count
FROM parsed_lines LEFT JOIN networks USING (network_id)
WHERE cnt IS NOT NULL AND hour IS NOT NULL
GROUP BY network_id, hour, network_name
