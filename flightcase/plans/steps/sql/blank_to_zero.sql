SELECT line_id, cases, deaths FROM case_lines WHERE well_formed
