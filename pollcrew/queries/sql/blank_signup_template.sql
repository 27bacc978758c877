SELECT * REPLACE ('__' AS volunteer_key, '__' AS volunteer_name, 0::BIGINT AS past_count, '' AS last_signup_date)
FROM saved_roster
