-- uses: latest_signup_per_volunteer signup_precincts shift_slots
SELECT volunteer_key, slot_time, district, precinct, row_id, signed_up_at
FROM latest_signup_per_volunteer JOIN signup_precincts USING (row_id) JOIN shift_slots USING (row_id)
WHERE precinct IS NOT NULL
