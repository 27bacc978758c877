WITH titles AS (
    SELECT sign_up, count(*) AS signups FROM signups WHERE sign_up IS NOT NULL GROUP BY sign_up
), split AS (
    SELECT *, list_filter(regexp_split_to_array(sign_up, $space), lambda w: w <> '') AS words FROM titles
), placed AS (
    SELECT *, list_position([regexp_full_match(w, '[0-9]{4}') FOR w IN words], true) AS year_at FROM split
)
SELECT sign_up,
       upper(CASE WHEN year_at > 1 THEN array_to_string(words[:year_at - 1], ' ')
                  ELSE coalesce(words[1], '') END) AS district,
       signups
FROM placed
