SELECT
    line_id,
    (SELECT coalesce(max(record_id), 0) FROM fact_case) + row_number() OVER (ORDER BY line_id)
        AS record_id
FROM raw_cases
