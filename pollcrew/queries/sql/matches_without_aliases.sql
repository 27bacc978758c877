-- uses: tier_hits
SELECT location_text, arg_min(precinct, tier) AS precinct
FROM tier_hits
WHERE match_type <> 'alias' AND coalesce(match_score > 85, true)
GROUP BY location_text
