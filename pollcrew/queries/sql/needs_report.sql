WITH seats AS (
    SELECT district, precinct, assignment_type = 'Proposed' AS proposed, assignment_type = 'Backup' AS backup,
           volunteer_key IS DISTINCT FROM '__' AS filled, role_name,
           CASE WHEN role_name LIKE 'Ballot Greeter%' THEN nullif(slot_time, '') END AS slot
    FROM $roster
    WHERE district IS NOT NULL AND precinct IS NOT NULL
), facts AS (
    SELECT district, precinct, 30 + 3 * count(DISTINCT slot) AS max_score,
           2 * count(DISTINCT slot) FILTER (filled AND proposed)
               + count(DISTINCT slot) FILTER (filled AND backup) AS points,
           least(1, count(*) FILTER (filled AND role_name = 'Precinct Captain')) AS has_captain,
           least(1, count(*) FILTER (filled AND role_name = 'Equipment Drop Off')) AS has_drop,
           least(1, count(*) FILTER (filled AND role_name = 'Equipment Pick Up')) AS has_pickup,
           least(1, count(*) FILTER (filled AND proposed AND role_name = 'Opener')) AS has_opener,
           least(1, count(*) FILTER (filled AND proposed AND role_name = 'Closer')) AS has_closer
    FROM seats
    GROUP BY district, precinct
)
SELECT district, precinct,
       points + 10 * has_captain + 5 * (has_drop + has_pickup + has_opener + has_closer) AS health_score, max_score,
       round_even(1000 * health_score / max_score, 0) / 10 AS health_percent,
       round_even(1000 * (max_score - health_score) / max_score, 0) / 10 AS need_score,
       if(has_captain, '✅', '❌') AS captain, if(has_drop, '✅', '❌') AS equipment_drop,
       if(has_pickup, '✅', '❌') AS equipment_pickup, if(has_opener, '✅', '❌') AS opener,
       if(has_closer, '✅', '❌') AS closer, points / 2 AS slot_coverage,
       CASE WHEN health_percent < 50 THEN '🔴 Critical' WHEN health_percent < 75 THEN '🟡 Needs Attention'
            ELSE '🟢 Good' END AS priority
FROM facts
