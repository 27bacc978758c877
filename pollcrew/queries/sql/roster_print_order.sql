-- uses: half_hours
SELECT row_number() OVER (
           ORDER BY CASE assignment_type WHEN 'Proposed' THEN 1 WHEN 'Backup' THEN 2 ELSE 3 END,
                    district NULLS LAST, precinct NULLS LAST, minute NULLS LAST, role_name NULLS LAST,
                    assignment_type NULLS LAST, slot_time NULLS LAST, volunteer_key NULLS LAST) AS print_position,
       assignment_type, district, precinct, slot_time, role_name, volunteer_key
FROM saved_roster LEFT JOIN half_hours USING (slot_time)
