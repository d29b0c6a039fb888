SELECT
    airport_id,
    state_id,
    count(*) FILTER (is_origin) AS departures,
    count(*) FILTER (NOT is_origin) AS arrivals,
    first_value(state_id) OVER (PARTITION BY airport_id ORDER BY count(*) DESC, state_id)
        AS usual_state_id
FROM (
    SELECT origin_airport_id, origin_state_id, true FROM fact_flight
    UNION ALL SELECT destination_airport_id, destination_state_id, false FROM fact_flight
) AS ends(airport_id, state_id, is_origin)
GROUP BY airport_id, state_id
QUALIFY state_id <> usual_state_id
