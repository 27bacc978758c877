-- uses: needs_report
SELECT (row_number() OVER (ORDER BY health_percent, district, precinct))::INT AS need_rank,
       district, precinct, health_percent, need_score
FROM needs_report
QUALIFY need_rank <= 10
