-- uses: location_matches normalized_locations
SELECT location_norm, sum(m.signups)::BIGINT AS signups
FROM location_matches m JOIN normalized_locations USING (location_text)
WHERE match_type = 'no_match' AND location_norm <> ''
GROUP BY location_norm
