-- uses: precinct_master half_hours slot_claims
WITH per_precinct AS (
    SELECT district, precinct, slot_time, count(*) FILTER (volunteer_key <> '__') AS claimants
    FROM (SELECT DISTINCT district, precinct, slot_time FROM precinct_master, half_hours
          WHERE district IS NOT NULL AND has_greeters)
    LEFT JOIN slot_claims USING (district, precinct, slot_time)
    GROUP BY ALL
)
SELECT district, slot_time, 4 * count(*) AS seats, sum(claimants)::BIGINT AS claims,
       sum(least(claimants, 4))::BIGINT AS seated, count(*) FILTER (claimants = 0) AS empty_precincts
FROM per_precinct
GROUP BY district, slot_time
