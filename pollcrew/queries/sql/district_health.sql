-- uses: needs_report
SELECT district, avg(health_percent) AS avg_health, count(*) AS precinct_count FROM needs_report GROUP BY district
