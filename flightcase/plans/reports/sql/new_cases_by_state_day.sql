SELECT date, name, cases - coalesce(previous_cases, 0) AS new_cases
FROM state_totals JOIN dim_state USING (state_id)
ORDER BY date, state_id
