WITH pairs AS (
    SELECT volunteer_key, precinct, count(*) AS signup_count,
           (sum(count(*)) OVER (PARTITION BY volunteer_key))::BIGINT AS total_signups
    FROM saved_roster
    WHERE volunteer_key NOT IN ('', '__')
    GROUP BY volunteer_key, precinct
)
SELECT volunteer_key, precinct, signup_count, first_name, last_name, email, phone, total_signups,
       round_even(1000 * signup_count / total_signups, 0) / 10 AS affinity_score,
       if(signup_count >= 5, 'suggestions', 'review_needed') AS list_name
FROM pairs LEFT JOIN volunteer_master USING (volunteer_key)
WHERE precinct IS NOT NULL
