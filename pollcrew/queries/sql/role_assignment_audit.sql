-- uses: role_lines current_role_assignments precinct_master
SELECT line_no, CASE
    WHEN district || precinct || role_name IS NULL THEN 'incomplete'
    WHEN line_no NOT IN (SELECT line_no FROM current_role_assignments) THEN 'overwritten'
    WHEN role_name NOT IN ('Precinct Captain', 'Equipment Drop Off', 'Equipment Pick Up', 'Opener', 'Closer')
        THEN 'unknown_role'
    WHEN NOT EXISTS (FROM precinct_master p WHERE p.district = r.district AND p.precinct = r.precinct)
        THEN 'unknown_precinct'
    WHEN volunteer_key = '__' THEN 'vacant'
    WHEN NOT EXISTS (FROM volunteer_master m WHERE m.volunteer_key = r.volunteer_key) THEN 'unknown_volunteer'
    ELSE 'ok' END AS status
FROM role_lines r
