WITH seats AS (
    SELECT line_no, role_name, district, number_name AS precinct, row_number() OVER (ORDER BY line_no, place) - 1 AS k
    FROM precincts, (VALUES (1, 'Captain'), (2, 'Equipment_Drop'), (3, 'Equipment_Pickup'), (4, 'Opener'),
                            (5, 'Closer')) roles(place, role_name)
), people AS (
    SELECT volunteer_key, row_number() OVER (ORDER BY line_no) - 1 AS turn FROM volunteer_master
)
SELECT line_no, role_name, district, precinct, volunteer_key
FROM seats JOIN people ON turn = k % (SELECT nullif(count(*), 0) FROM volunteer_master)
