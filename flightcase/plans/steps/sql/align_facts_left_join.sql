SELECT date, state_id, arrivals, deaths - coalesce(previous_deaths, 0) AS new_deaths
FROM state_arrivals LEFT JOIN state_totals USING (date, state_id)
