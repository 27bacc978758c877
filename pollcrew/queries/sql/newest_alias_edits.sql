SELECT lower(location_text).regexp_replace($outer_space, '', 'g').translate('*,', '')
           .regexp_replace($space, ' ', 'g') AS alias_key,
       arg_max(precinct, edit_id) AS precinct, max(edit_id) AS edit_id
FROM alias_edits
WHERE location_text IS NOT NULL AND precinct IS NOT NULL
GROUP BY 1
