-- uses: alias_matches exact_matches substring_matches word_matches polling_place_matches best_address_scores
SELECT *, 1 AS tier, 'alias' AS match_type FROM alias_matches
UNION ALL BY NAME SELECT *, 2 AS tier, 'exact' AS match_type FROM exact_matches
UNION ALL BY NAME SELECT *, 3 AS tier, 'substring' AS match_type FROM substring_matches
UNION ALL BY NAME SELECT *, 4 AS tier, 'word_match' AS match_type FROM word_matches
UNION ALL BY NAME SELECT *, 5 AS tier, 'polling_place_fuzzy' AS match_type, 100 AS match_score
                  FROM polling_place_matches
UNION ALL BY NAME SELECT *, 6 AS tier, 'address_fuzzy' AS match_type FROM best_address_scores
