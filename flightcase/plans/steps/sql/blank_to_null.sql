SELECT line_id, air_time, distance FROM flight_lines WHERE well_formed
