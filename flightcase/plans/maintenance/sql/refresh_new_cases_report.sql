WITH totals AS (
    SELECT date, state_id, sum(cases)::BIGINT AS cases
    FROM (
        SELECT date, state_id, cases FROM fact_case SEMI JOIN dim_state USING (state_id)
        UNION ALL SELECT date, state_id, cases FROM usable_cases
    )
    GROUP BY ALL
),
fresh AS (
    SELECT today.*, today.cases - coalesce(before.cases, 0) AS new_cases
    FROM totals AS today
    LEFT JOIN totals AS before ON before.state_id = today.state_id AND before.date = today.date - 1
)
SELECT
    fresh.*,
    CASE
        WHEN saved.cases IS NULL THEN 'added'
        WHEN saved.cases = fresh.cases AND saved.cases - coalesce(previous_cases, 0) = new_cases
            THEN 'same'
        ELSE 'changed'
    END AS status
FROM fresh LEFT JOIN state_totals AS saved USING (date, state_id)
