-- uses: location_matches normalized_locations edited_aliases matches_without_aliases
SELECT location_text, match_type AS old_match_type, m.precinct AS old_precinct,
       coalesce(upper(regexp_replace(e.precinct, $outer_space, '', 'g')), w.precinct) AS new_precinct, m.signups
FROM location_matches m JOIN normalized_locations USING (location_text)
LEFT JOIN matches_without_aliases w USING (location_text)
LEFT JOIN edited_aliases e ON alias_key = location_norm
WHERE new_precinct IS DISTINCT FROM old_precinct
