-- uses: location_matches normalized_locations precinct_master names_by_words polling_place_fits
WITH fits(location_text, match_type, candidate) AS (
    SELECT location_text, 'exact', precinct
    FROM normalized_locations JOIN precinct_master ON location_upper = precinct_name
    UNION
    SELECT location_text, 'substring', precinct
    FROM normalized_locations JOIN precinct_master ON contains(location_upper, precinct_name)
    UNION
    SELECT location_text, 'word_match', precinct FROM names_by_words JOIN precinct_master USING (precinct_name)
    UNION
    SELECT location_text, 'polling_place_fuzzy', precinct FROM polling_place_fits
)
SELECT location_text, match_type, precinct, count(*) AS candidates, signups
FROM location_matches JOIN fits USING (location_text, match_type)
GROUP BY ALL
HAVING count(*) > 1
