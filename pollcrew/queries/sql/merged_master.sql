-- uses: stored_master latest_signup_per_volunteer
SELECT volunteer_key, first_name, last_name, email, phone, max(past_volunteer_count) AS past_volunteer_count,
       min(first_signup_date) AS first_signup_date, max(last_signup_date) AS last_signup_date
FROM (
    SELECT * EXCLUDE (line_no) FROM stored_master
    UNION ALL
    SELECT volunteer_key, first_name, last_name, email, phone, 1, signed_up_at, signed_up_at
    FROM latest_signup_per_volunteer
)
WHERE volunteer_key || first_name || last_name || email || phone IS NOT NULL
GROUP BY ALL
