-- uses: needs_report
SELECT count(*) AS total_precincts,
       count(*) FILTER (health < 50) AS critical,
       count(*) FILTER (health >= 50 AND health < 75) AS needs_attention,
       count(*) FILTER (health >= 75) AS good,
       count(*) FILTER (health <= 25) AS health_0_25,
       count(*) FILTER (health > 25 AND health <= 50) AS health_25_50,
       count(*) FILTER (health > 50 AND health <= 75) AS health_50_75,
       count(*) FILTER (health > 75) AS health_75_100
FROM (SELECT health_percent AS health FROM needs_report)
