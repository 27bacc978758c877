-- uses: title_districts location_matches precinct_master
SELECT row_id, coalesce(t.district, '') AS district, m.precinct, coalesce(match_type, 'no_match') AS match_type,
       EXISTS (FROM precinct_master p WHERE p.district = coalesce(t.district, '') AND p.precinct = m.precinct)
           AS district_agrees
FROM signups LEFT JOIN title_districts t USING (sign_up) LEFT JOIN location_matches m USING (location_text)
