-- uses: location_matches normalized_locations tier_hits clean_signups aliases_in_force edited_aliases
WITH early AS (
    SELECT DISTINCT location_text
    FROM signups JOIN clean_signups USING (row_id)
    WHERE location_text IS NOT NULL AND coalesce(signed_up_at < TIMESTAMP '2025-01-01', true)
), unaliased AS (
    FROM tier_hits WHERE match_type <> 'alias' AND coalesce(match_score > 85, true)
    QUALIFY row_number() OVER (PARTITION BY location_text ORDER BY tier) = 1
), changed_aliases AS (
    SELECT alias_key, precinct FROM edited_aliases EXCEPT SELECT alias_key, precinct FROM aliases_in_force
)
SELECT 1 AS run_no, location_text, match_type, precinct, match_score, false AS reused
FROM location_matches JOIN early USING (location_text)
UNION ALL
SELECT 2, location_text, match_type, precinct, match_score, location_text IN (FROM early) FROM location_matches
UNION ALL
SELECT 3, location_text, CASE WHEN e.precinct IS NULL THEN coalesce(match_type, 'no_match') ELSE 'alias' END,
       coalesce(upper(regexp_replace(e.precinct, $outer_space, '', 'g')), u.precinct),
       CASE WHEN e.precinct IS NULL THEN match_score END, NOT EXISTS (FROM changed_aliases)
FROM normalized_locations LEFT JOIN unaliased u USING (location_text)
LEFT JOIN edited_aliases e ON alias_key = location_norm
