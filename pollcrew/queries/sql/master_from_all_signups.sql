-- uses: clean_signups
SELECT volunteer_key, first_name, last_name, email, phone, count(*) AS past_volunteer_count,
       min(signed_up_at) AS first_signup_date, max(signed_up_at) AS last_signup_date
FROM clean_signups
WHERE email IS NOT NULL
GROUP BY ALL
