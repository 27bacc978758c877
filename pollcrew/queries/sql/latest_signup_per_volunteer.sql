-- uses: clean_signups
SELECT c.volunteer_key, row_id, c.first_name, c.last_name, c.email, c.phone, c.signed_up_at,
       s.sign_up, s.location_text, s.item_text
FROM clean_signups c JOIN signups s USING (row_id)
QUALIFY row_number() OVER (PARTITION BY c.volunteer_key ORDER BY c.signed_up_at DESC NULLS LAST, row_id) = 1
