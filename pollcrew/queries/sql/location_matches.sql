-- uses: normalized_locations tier_hits precinct_buildings
WITH winners AS (
    FROM tier_hits WHERE coalesce(match_score > 85, true)
    QUALIFY row_number() OVER (PARTITION BY location_text ORDER BY tier) = 1
)
SELECT location_text, coalesce(match_type, 'no_match') AS match_type, w.precinct, match_score,
       polling_place, address, maps_url, signups
FROM normalized_locations LEFT JOIN winners w USING (location_text) LEFT JOIN precinct_buildings USING (line_no)
