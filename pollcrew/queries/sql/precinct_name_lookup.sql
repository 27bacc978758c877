-- uses: precinct_master
SELECT precinct_name, min(line_no) AS first_line, arg_max(precinct, line_no) AS precinct, count(*) AS entries
FROM precinct_master
GROUP BY precinct_name
