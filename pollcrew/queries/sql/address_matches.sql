-- uses: best_address_scores
FROM best_address_scores WHERE match_score > 85
