SELECT date, arrivals, code, name
FROM state_arrivals JOIN dim_state USING (state_id)
ORDER BY date, state_id
