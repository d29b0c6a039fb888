SELECT date, state_id, arrivals, coalesce(deaths - previous_deaths, deaths, 0) AS new_deaths
FROM state_arrivals LEFT JOIN state_totals USING (date, state_id)
