-- uses: roster_template current_role_assignments stored_master
WITH people AS (
    FROM stored_master WHERE volunteer_key <> '__'
    QUALIFY row_number() OVER (PARTITION BY volunteer_key ORDER BY line_no) = 1
)
SELECT t.*, coalesce(a.volunteer_key, '__') AS volunteer_key,
       if(p.line_no IS NULL, '__', concat(first_name, ' ', last_name)) AS volunteer_name,
       coalesce(past_volunteer_count, 0) AS past_count,
       coalesce(strftime(p.last_signup_date, '%Y-%m-%d'), '') AS last_signup_date
FROM roster_template t
LEFT JOIN current_role_assignments a USING (district, precinct, role_name)
LEFT JOIN people p ON p.volunteer_key = a.volunteer_key
WHERE role_name NOT LIKE 'Ballot Greeter%'
