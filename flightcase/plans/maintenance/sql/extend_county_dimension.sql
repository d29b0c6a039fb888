SELECT county_id, name, is_new FROM extended_counties
