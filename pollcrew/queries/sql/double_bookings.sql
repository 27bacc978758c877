SELECT volunteer_key, slot_time, count(DISTINCT (district, precinct, role_name)) AS seats,
       count(DISTINCT (district, precinct)) AS precincts
FROM saved_roster
WHERE assignment_type = 'Proposed' AND district || precinct || role_name IS NOT NULL AND slot_time <> ''
  AND volunteer_key NOT IN ('', '__')
GROUP BY volunteer_key, slot_time
HAVING seats > 1
