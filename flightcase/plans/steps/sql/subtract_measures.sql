SELECT date, state_id, deaths - previous_deaths AS new_deaths
FROM state_totals
WHERE previous_deaths IS NOT NULL
