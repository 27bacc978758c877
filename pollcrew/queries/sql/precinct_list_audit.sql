-- uses: precinct_master precinct_name_lookup precinct_addresses
SELECT line_no, number_name, CASE
    WHEN m.precinct IS NULL THEN 'malformed'
    WHEN m.district IS NULL THEN 'no_district'
    WHEN line_no > min(line_no) OVER (PARTITION BY m.district, m.precinct) THEN 'repeated'
    WHEN n.precinct <> m.precinct THEN 'name_taken'
    WHEN a.address = '' THEN 'no_address'
    ELSE 'ok' END AS status
FROM precincts LEFT JOIN precinct_master m USING (line_no) LEFT JOIN precinct_name_lookup n USING (precinct_name)
LEFT JOIN precinct_addresses a USING (line_no)
