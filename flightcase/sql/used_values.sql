-- Each code or state name on a staged line, with its role and the kind of key it must match.
SELECT line_id, role, key_kind, value, strip_accents(lower(value)) AS match_key
FROM (
    SELECT line_id, role, key_kind, coalesce(field, '') AS value
    FROM (
        SELECT line_id, 'mkt_carrier', 'airline_code', mkt_carrier FROM raw_flights
        UNION ALL
        SELECT line_id, 'origin', 'airport_code', origin FROM raw_flights
        UNION ALL
        SELECT line_id, 'dest', 'airport_code', dest FROM raw_flights
        UNION ALL
        SELECT line_id, 'origin_state_abr', 'state_code', origin_state_abr FROM raw_flights
        UNION ALL
        SELECT line_id, 'dest_state_abr', 'state_code', dest_state_abr FROM raw_flights
        UNION ALL
        SELECT line_id, 'state', 'state_name', state FROM raw_cases
    ) AS uses(line_id, role, key_kind, field)
)
