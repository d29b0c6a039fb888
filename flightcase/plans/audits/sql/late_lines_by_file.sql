WITH dated AS (
    SELECT source, file_name, try_cast(field AS DATE) AS date
    FROM (
        SELECT 'flights' AS source, file_name, fl_date AS field FROM raw_flights
        UNION ALL SELECT 'cases', file_name, date FROM raw_cases
    )
    WHERE regexp_full_match(field, '[1-9]\d{3}-\d\d-\d\d') AND date IS NOT NULL
),
main_months AS (
    SELECT source, file_name, date_trunc('month', date)::DATE AS month
    FROM dated
    GROUP BY source, file_name, month
    QUALIFY row_number() OVER (PARTITION BY source, file_name ORDER BY count(*) DESC, month) = 1
)
SELECT
    source, file_name, month,
    count(*) AS dated_lines,
    count(*) FILTER (date < month) AS late_lines,
    greatest(month - min(date), 0)::INTEGER AS max_days_late
FROM dated JOIN main_months USING (source, file_name)
GROUP BY source, file_name, month
