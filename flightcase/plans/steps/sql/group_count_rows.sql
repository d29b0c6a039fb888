SELECT date, state_id, arrivals FROM state_arrivals
