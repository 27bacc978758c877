-- uses: needs_report signup_affinity
SELECT district, precinct,
       (row_number() OVER (PARTITION BY district, precinct ORDER BY signup_count DESC, volunteer_key))::INT
           AS call_rank,
       volunteer_key, signup_count, need_score
FROM needs_report JOIN signup_affinity USING (precinct) ANTI JOIN saved_roster USING (volunteer_key)
WHERE health_percent < 50
QUALIFY call_rank <= 3
