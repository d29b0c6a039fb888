SELECT 1::BIGINT AS line_no, 'date,state,number_of_flights,number_of_new_cases' AS line_text
UNION ALL
SELECT
    1 + row_number() OVER (ORDER BY date, state_id),
    concat_ws(
        ',',
        date,
        if(regexp_matches(name, '[,"\r\n]'), '"' || replace(name, '"', '""') || '"', name),
        flights,
        coalesce(cases - previous_cases, cases, 0)
    )
FROM state_departures
JOIN dim_state USING (state_id)
LEFT JOIN state_totals USING (date, state_id)
