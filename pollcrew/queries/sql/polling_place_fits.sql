-- uses: normalized_locations precinct_buildings
SELECT location_text, line_no, precinct
FROM normalized_locations
JOIN precinct_buildings ON contains(location_norm, place_norm) OR contains(place_norm, location_norm)
WHERE location_norm <> '' AND place_norm <> ''
