-- uses: normalized_locations precinct_name_lookup
SELECT location_text, arg_min(precinct, first_line) AS precinct
FROM normalized_locations JOIN precinct_name_lookup ON contains(location_upper, precinct_name)
GROUP BY location_text
