-- uses: unmatched_spellings precinct_buildings
WITH spellings AS MATERIALIZED (
    SELECT location_norm, list_distinct([location_norm[i:i + 2] FOR i IN range(1, length(location_norm) - 1)]) AS a
    FROM unmatched_spellings
), places AS MATERIALIZED (
    SELECT line_no, precinct, list_distinct([place_norm[i:i + 2] FOR i IN range(1, length(place_norm) - 1)]) AS b
    FROM precinct_buildings
)
SELECT location_norm, line_no, precinct, len(list_intersect(a, b)) / len(list_distinct(a || b)) AS similarity
FROM spellings JOIN places ON list_has_any(a, b)
WHERE similarity >= 0.75
