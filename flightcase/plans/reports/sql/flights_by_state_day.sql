SELECT date, name, flights AS number_of_flights
FROM state_departures JOIN dim_state USING (state_id)
ORDER BY date, state_id
