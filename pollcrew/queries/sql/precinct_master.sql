WITH parsed AS (
    SELECT line_no, upper(regexp_replace(district, $outer_space, '', 'g')) AS district,
           regexp_extract(regexp_replace(number_name, $outer_space, '', 'g'),
                          '^([0-9]+)[\s\v\x85\pZ]*-[\s\v\x85\pZ]*(.+)$', ['number', 'name']) AS entry
    FROM precincts
)
SELECT line_no, entry.number AS precinct_number, upper(entry.name) AS precinct_name, district,
       entry.number || ' - ' || upper(entry.name) AS precinct
FROM parsed
WHERE entry.name <> ''
