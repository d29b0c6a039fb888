SELECT state_id, date, arrivals, code, name FROM state_arrivals JOIN dim_state USING (state_id)
