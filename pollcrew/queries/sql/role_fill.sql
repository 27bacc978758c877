SELECT role_name, count(*) AS total_seats, count(*) FILTER (volunteer_key IS DISTINCT FROM '__') AS filled_seats
FROM saved_roster
WHERE role_name IS NOT NULL
GROUP BY role_name
