-- uses: normalized_locations precinct_name_lookup
SELECT location_text, precinct FROM normalized_locations JOIN precinct_name_lookup ON location_upper = precinct_name
