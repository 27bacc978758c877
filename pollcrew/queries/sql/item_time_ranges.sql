WITH tokens AS (
    SELECT row_id,
           [regexp_extract(t, '^([0-9]+):?([0-9]*) *(.*)', ['h', 'm', 'half'])
            FOR t IN regexp_extract_all(lower(item_text), '[0-9]{1,2}(:[0-9]{2})? *(am|pm)?')] AS parts
    FROM signups
), times AS (
    SELECT row_id,
           [CASE WHEN p.half <> '' AND p.h::INT BETWEEN 1 AND 12 AND ('0' || p.m)::INT < 60
                 THEN p.h::INT % 12 * 60 + ('0' || p.m)::INT + if(p.half = 'pm', 720, 0) END
            FOR p IN parts] AS minutes
    FROM tokens
)
SELECT row_id,
       CASE WHEN minutes[2] IS NOT NULL THEN minutes[1] END AS start_minute,
       CASE WHEN minutes[1] IS NOT NULL THEN minutes[2] END AS end_minute
FROM times
