-- uses: names_by_words precinct_name_lookup
SELECT location_text, arg_min(precinct, first_line) AS precinct
FROM names_by_words JOIN precinct_name_lookup USING (precinct_name)
GROUP BY location_text
