-- uses: normalized_locations precinct_name_lookup
SELECT location_text, precinct_name
FROM (SELECT location_text, regexp_split_to_array(location_upper, $space) AS words FROM normalized_locations)
JOIN (SELECT precinct_name, [w FOR w IN regexp_split_to_array(precinct_name, $space) IF length(w) > 2] AS significant
      FROM precinct_name_lookup) ON len(significant) > 0 AND list_has_all(words, significant)
