WITH forms AS (
    SELECT location_text, upper(regexp_replace(location_text, $outer_space, '', 'g')) AS location_upper,
           lower(location_text).regexp_replace($outer_space, '', 'g').translate('*,', '')
               .regexp_replace($space, ' ', 'g') AS location_norm,
           count(*) AS signups
    FROM signups
    WHERE location_text IS NOT NULL
    GROUP BY location_text
)
SELECT location_text, location_upper, location_norm,
       CASE WHEN len(words) > 5 THEN array_to_string(words[-5:], ' ') END AS address_tail, signups
FROM (SELECT *, regexp_extract_all(location_norm, '[^ ]+') AS words FROM forms)
