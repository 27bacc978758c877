-- uses: clean_signups
WITH served AS (
    SELECT DISTINCT volunteer_key, start_at::DATE AS election_day,
           min(start_at::DATE) OVER (PARTITION BY volunteer_key) AS cohort_day
    FROM clean_signups
    WHERE start_at IS NOT NULL AND volunteer_key <> '__'
), cohorts AS (
    SELECT cohort_day, count(DISTINCT volunteer_key) AS cohort_size FROM served GROUP BY cohort_day
)
SELECT cohort_day, election_day, count(*) AS volunteers, cohort_size, 100 * count(*) / cohort_size AS retained_percent
FROM served JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, election_day, cohort_size
