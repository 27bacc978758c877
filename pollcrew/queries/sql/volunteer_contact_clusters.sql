-- uses: clean_signups
WITH RECURSIVE contacts AS (
    SELECT volunteer_key, 'phone' AS kind, phone AS contact FROM clean_signups WHERE volunteer_key <> '__'
    UNION
    SELECT volunteer_key, 'email', lower(regexp_replace(email, $outer_space, '', 'g'))
    FROM clean_signups WHERE volunteer_key <> '__'
), real_contacts AS (
    FROM contacts WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), reachable(volunteer_key, other) AS (
    SELECT volunteer_key, volunteer_key FROM contacts
    UNION
    SELECT r.volunteer_key, b.volunteer_key
    FROM reachable r JOIN real_contacts a ON a.volunteer_key = r.other JOIN real_contacts b USING (kind, contact)
)
SELECT volunteer_key, min(other) AS cluster_key, count(*) AS cluster_size FROM reachable GROUP BY volunteer_key
