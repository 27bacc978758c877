SELECT * REPLACE (
    try_strptime(regexp_replace(first_signup_date, $outer_space, '', 'g'), $time_formats) AS first_signup_date,
    try_strptime(regexp_replace(last_signup_date, $outer_space, '', 'g'), $time_formats) AS last_signup_date
)
FROM volunteer_master
