WITH people AS (
    FROM volunteer_master WHERE volunteer_key NOT IN ('', '__')
    QUALIFY row_number() OVER (PARTITION BY volunteer_key ORDER BY line_no) = 1
)
SELECT p.volunteer_key, first_name, last_name, email, phone, past_volunteer_count,
       district, precinct, assignment_type, slot_time, role_name,
       count(r.volunteer_key) OVER person AS total_assignments,
       count(DISTINCT precinct) OVER person AS unique_precincts
FROM people p LEFT JOIN saved_roster r ON r.volunteer_key = p.volunteer_key
WINDOW person AS (PARTITION BY p.volunteer_key)
