-- uses: newest_alias_edits aliases_in_force
SELECT alias_key, coalesce(e.precinct, a.precinct) AS precinct,
       CASE WHEN e.precinct IS NULL THEN 'kept' WHEN a.precinct IS NULL THEN 'added' ELSE 'replaced' END AS change
FROM newest_alias_edits e FULL JOIN aliases_in_force a USING (alias_key)
