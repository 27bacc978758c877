-- uses: role_lines
FROM role_lines
WHERE district || precinct || role_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY district, precinct, role_name ORDER BY line_no DESC) = 1
