-- uses: needs_report
FROM needs_report ORDER BY district, precinct LIMIT 50
