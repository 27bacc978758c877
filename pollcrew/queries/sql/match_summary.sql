-- uses: location_matches
SELECT (SELECT count(*) FROM signups) AS signups, count(*) AS locations,
       count(*) FILTER (match_type = 'alias') AS alias_matches,
       count(*) FILTER (match_type = 'exact') AS exact_matches,
       count(*) FILTER (match_type = 'substring') AS substring_matches,
       count(*) FILTER (match_type = 'word_match') AS word_matches,
       count(*) FILTER (match_type = 'polling_place_fuzzy') AS polling_place_matches,
       count(*) FILTER (match_type = 'address_fuzzy') AS address_matches,
       count(*) FILTER (match_type = 'no_match') AS unmatched,
       if(locations = 0, 0, 100 * (locations - unmatched) / locations) AS match_rate,
       unmatched = 0 AS passed
FROM location_matches
