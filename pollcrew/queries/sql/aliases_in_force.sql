FROM location_aliases
WHERE precinct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alias_key ORDER BY line_no DESC) = 1
