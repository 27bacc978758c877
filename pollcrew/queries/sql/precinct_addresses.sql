-- uses: precinct_master precinct_buildings
SELECT m.line_no, m.precinct, coalesce(polling_place, '') AS polling_place, coalesce(address, '') AS address,
       coalesce(maps_url, '') AS maps_url
FROM precinct_master m LEFT JOIN precinct_buildings b ON b.as_typed = m.precinct
QUALIFY row_number() OVER (PARTITION BY m.line_no ORDER BY b.line_no) = 1
