SELECT date, name, cases
FROM state_totals JOIN dim_state USING (state_id)
ORDER BY date, state_id
