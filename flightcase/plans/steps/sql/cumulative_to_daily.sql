SELECT date, state_id, deaths - coalesce(previous_deaths, 0) AS new_deaths FROM state_totals
