SELECT date, state_id, deaths, date - 1 AS previous_date FROM state_totals
