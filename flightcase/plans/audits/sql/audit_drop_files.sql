WITH files AS (
    SELECT DISTINCT file_path, expected_fields
    FROM drop_lines
    JOIN (VALUES ('lookups/', 2), ('flights/', 15), ('cases/', 6)) AS kinds(folder, expected_fields)
        ON starts_with(file_path, folder)
)
SELECT
    file_path,
    expected_fields,
    count(*) FILTER (line = '') AS empty_lines,
    count(*) FILTER (line <> '' AND len(fields) < expected_fields) AS short_lines,
    count(*) FILTER (len(fields) = expected_fields) AS complete_lines,
    count(*) FILTER (len(fields) > expected_fields) AS long_lines
FROM files LEFT JOIN dropped_fields USING (file_path)
GROUP BY ALL
