-- uses: clean_signups first_loaded_signups location_matches
WITH pairs AS (
    SELECT volunteer_key, precinct, count(*) AS signup_count,
           (sum(count(*)) OVER (PARTITION BY volunteer_key))::BIGINT AS total_signups
    FROM first_loaded_signups JOIN signups USING (row_id) JOIN clean_signups USING (row_id)
    JOIN location_matches USING (location_text)
    WHERE volunteer_key <> '__' AND precinct IS NOT NULL
    GROUP BY volunteer_key, precinct
)
SELECT *, round_even(1000 * signup_count / total_signups, 0) / 10 AS affinity_score, signup_count >= 5 AS suggested
FROM pairs
