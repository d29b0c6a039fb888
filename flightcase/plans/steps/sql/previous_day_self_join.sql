SELECT date, state_id, deaths, previous_deaths FROM state_totals
