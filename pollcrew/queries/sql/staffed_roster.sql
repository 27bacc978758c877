-- uses: roster_template precinct_addresses current_role_assignments greeter_placement merged_master
WITH seats AS (
    SELECT t.*, role_name LIKE 'Ballot Greeter%' AS is_greeter,
           coalesce(CASE WHEN NOT is_greeter THEN a.volunteer_key
                         WHEN t.line_no = min(t.line_no) OVER (PARTITION BY district, precinct)
                             THEN g.volunteer_key END,
                    '__') AS volunteer_key
    FROM roster_template t
    LEFT JOIN current_role_assignments a USING (district, precinct, role_name)
    LEFT JOIN greeter_placement g USING (district, precinct, role_name, slot_time, assignment_type)
), people AS (
    FROM merged_master WHERE volunteer_key <> '__'
    QUALIFY row_number() OVER (PARTITION BY volunteer_key ORDER BY first_name, last_name, email, phone) = 1
)
SELECT line_no, 'TBD' AS election_date, assignment_type, district, precinct, precinct AS precinct_number_name,
       polling_place, address, maps_url, slot_time, role_name, volunteer_key,
       coalesce(first_name || ' ' || last_name, if(is_greeter, volunteer_key, '__')) AS volunteer_name,
       coalesce(past_volunteer_count, if(first_name IS NULL AND is_greeter AND volunteer_key <> '__', 1, 0))
           AS past_count,
       coalesce(strftime(people.last_signup_date, '%Y-%m-%d'), '') AS last_signup_date
FROM seats JOIN precinct_addresses USING (line_no, precinct) LEFT JOIN people USING (volunteer_key)
