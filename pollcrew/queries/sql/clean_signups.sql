SELECT row_id, upper(first_name || '_' || last_name || '_' || phone) AS volunteer_key,
       first_name, last_name, email, phone, start_at, end_at, signed_up_at
FROM (
    SELECT row_id, email,
           regexp_replace(coalesce(first_name, ''), $outer_space, '', 'g') AS first_name,
           regexp_replace(coalesce(last_name, ''), $outer_space, '', 'g') AS last_name,
           regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone,
           try_strptime(regexp_replace(start_datetime, $outer_space, '', 'g'), $time_formats) AS start_at,
           try_strptime(regexp_replace(end_datetime, $outer_space, '', 'g'), $time_formats) AS end_at,
           try_strptime(regexp_replace(sign_up_timestamp, $outer_space, '', 'g'), $time_formats) AS signed_up_at
    FROM signups
)
