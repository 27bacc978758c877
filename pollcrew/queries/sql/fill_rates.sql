SELECT ['both', 'district', 'role', 'total'][grouping(r.district, r.role_name) + 1] AS breakdown,
       coalesce(r.district, '(all)') AS district, coalesce(r.role_name, '(all)') AS role_name, count(*) AS total_seats,
       count(*) FILTER (volunteer_key IS DISTINCT FROM '__') AS filled_seats,
       100 * filled_seats / total_seats AS fill_percent
FROM saved_roster r
WHERE r.district IS NOT NULL AND r.role_name IS NOT NULL
GROUP BY CUBE (r.district, r.role_name)
HAVING count(*) > 0
