SELECT district, precinct, slot_time,
       count(*) FILTER (volunteer_key IS DISTINCT FROM '__' AND assignment_type = 'Proposed') > 0 AS has_proposed,
       count(*) FILTER (volunteer_key IS DISTINCT FROM '__' AND assignment_type = 'Backup') > 0 AS has_backup,
       2 * has_proposed::INT + has_backup::INT AS points
FROM saved_roster
WHERE role_name LIKE 'Ballot Greeter%' AND district || precinct IS NOT NULL AND slot_time <> ''
GROUP BY district, precinct, slot_time
