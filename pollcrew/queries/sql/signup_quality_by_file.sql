-- uses: clean_signups first_loaded_signups
SELECT source_file, count(*) AS records,
       count(*) - count(start_at) AS no_start,
       count(*) - count(end_at) AS no_end,
       count(*) - count(signed_up_at) AS no_timestamp,
       count(*) - count(c.email) AS no_email,
       count(*) FILTER (c.phone = '') AS no_phone,
       count(*) FILTER (volunteer_key = '__') AS unnamed,
       count(*) FILTER (row_id NOT IN (FROM first_loaded_signups)) AS repeats
FROM clean_signups c JOIN signups USING (row_id)
GROUP BY source_file
