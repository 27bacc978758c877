-- uses: half_hours slot_coverage
WITH uncovered AS (
    SELECT district, precinct, minute,
           minute - 30 * row_number() OVER (PARTITION BY district, precinct ORDER BY minute) AS run
    FROM (SELECT DISTINCT district, precinct FROM saved_roster WHERE district || precinct IS NOT NULL)
    JOIN half_hours ON has_greeters
    ANTI JOIN (FROM slot_coverage WHERE has_proposed) USING (district, precinct, slot_time)
)
SELECT district, precinct, min(minute) AS start_minute, max(minute) + 30 AS end_minute
FROM uncovered
GROUP BY district, precinct, run
