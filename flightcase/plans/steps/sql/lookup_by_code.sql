SELECT line_id, mkt_carrier, min(airline_id) AS airline_id
FROM raw_flights JOIN dim_airline ON code COLLATE NOCASE.NOACCENT = coalesce(mkt_carrier, '')
GROUP BY ALL
