-- The dropped lines other than headers, without line ends and split into unquoted fields.
SELECT
    file_path,
    line,
    [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM (
    SELECT file_path, regexp_replace(line_text, '\r$', '') AS line
    FROM drop_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_path)
)
