-- uses: precinct_master half_hours
WITH seats AS (
    SELECT 'Proposed' AS assignment_type, '' AS slot_time,
           unnest(['Precinct Captain', 'Equipment Drop Off', 'Equipment Pick Up']) AS role_name
    UNION ALL
    SELECT kind, slot_time,
           unnest(CASE WHEN has_greeters THEN ['Ballot Greeter 1', 'Ballot Greeter 2']
                       WHEN minute = 330 THEN ['Opener'] ELSE ['Closer'] END)
    FROM half_hours, (VALUES ('Proposed'), ('Backup')) kinds(kind)
)
SELECT line_no, district, precinct, seats.* FROM precinct_master, seats
