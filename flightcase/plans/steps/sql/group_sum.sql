SELECT date, state_id, deaths FROM state_totals
