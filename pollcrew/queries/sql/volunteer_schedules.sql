-- uses: half_hours
WITH held AS (
    SELECT DISTINCT volunteer_key, district, precinct, assignment_type, minute
    FROM saved_roster JOIN half_hours USING (slot_time)
    WHERE district || precinct IS NOT NULL AND assignment_type IN ('Proposed', 'Backup')
      AND volunteer_key NOT IN ('', '__')
), runs AS (
    SELECT *, minute - 30 * row_number() OVER (
        PARTITION BY volunteer_key, district, precinct, assignment_type ORDER BY minute) AS run
    FROM held
)
SELECT volunteer_key, district, precinct, assignment_type, min(minute) AS start_minute, max(minute) + 30 AS end_minute
FROM runs
GROUP BY volunteer_key, district, precinct, assignment_type, run
