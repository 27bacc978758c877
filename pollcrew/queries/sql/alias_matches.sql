-- uses: normalized_locations aliases_in_force
SELECT location_text, upper(regexp_replace(precinct, $outer_space, '', 'g')) AS precinct
FROM normalized_locations JOIN aliases_in_force ON alias_key = location_norm
