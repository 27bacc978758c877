-- uses: location_matches location_first_rows
SELECT match_type,
       if(match_type LIKE '%fuzzy',
          row_number() OVER (PARTITION BY match_type ORDER BY match_score DESC, first_row_id),
          row_number() OVER (PARTITION BY match_type ORDER BY location_text)) AS list_rank,
       location_text, precinct, match_score
FROM location_matches JOIN location_first_rows USING (location_text)
QUALIFY match_type IN ('alias', 'word_match')
     OR match_type IN ('substring', 'address_fuzzy') AND list_rank <= 10
     OR match_type = 'polling_place_fuzzy' AND list_rank <= 20
