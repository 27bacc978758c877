-- uses: tier_hits normalized_locations
WITH thresholds AS (
    SELECT unnest([70, 75, 80, 85, 90, 95, 100]) AS threshold
), matched AS (
    SELECT threshold, location_text, min(tier) AS tier
    FROM thresholds JOIN tier_hits ON coalesce(match_score > threshold, true)
    GROUP BY threshold, location_text
)
SELECT threshold, count(tier) AS matched_locations, count(*) FILTER (tier >= 5) AS fuzzy_locations,
       coalesce(sum(signups), 0)::BIGINT AS matched_signups
FROM thresholds LEFT JOIN matched USING (threshold) LEFT JOIN normalized_locations USING (location_text)
GROUP BY threshold
