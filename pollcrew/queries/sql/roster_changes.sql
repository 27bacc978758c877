-- uses: staffed_roster
WITH holdings AS (
    SELECT DISTINCT district, precinct, assignment_type, coalesce(slot_time, '') AS slot_time, role_name,
                    volunteer_key, change
    FROM (SELECT *, 'removed' AS change FROM saved_roster
          UNION ALL BY NAME SELECT *, 'added' AS change FROM staffed_roster)
    WHERE district || precinct || assignment_type || role_name IS NOT NULL AND volunteer_key NOT IN ('', '__')
)
FROM holdings
QUALIFY count(*) OVER (PARTITION BY district, precinct, assignment_type, slot_time, role_name, volunteer_key) = 1
