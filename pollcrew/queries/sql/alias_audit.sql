-- uses: aliases_in_force normalized_locations alias_matches matches_without_aliases precinct_master
WITH used AS (
    SELECT line_no, sum(signups)::BIGINT AS signups, bool_and(w.precinct IS NOT DISTINCT FROM m.precinct) AS redundant
    FROM aliases_in_force JOIN normalized_locations ON alias_key = location_norm
    JOIN alias_matches m USING (location_text) LEFT JOIN matches_without_aliases w USING (location_text)
    GROUP BY line_no
)
SELECT line_no, alias_key, CASE
    WHEN precinct IS NULL THEN 'incomplete'
    WHEN line_no NOT IN (SELECT line_no FROM aliases_in_force) THEN 'overwritten'
    WHEN upper(regexp_replace(precinct, $outer_space, '', 'g')) NOT IN (SELECT precinct FROM precinct_master)
        THEN 'unknown_precinct'
    WHEN used.signups IS NULL THEN 'unused'
    WHEN redundant THEN 'redundant'
    ELSE 'needed' END AS status, coalesce(used.signups, 0) AS signups
FROM location_aliases LEFT JOIN used USING (line_no)
