-- uses: clean_signups signup_precincts shift_slots half_hours
SELECT start_at::DATE AS election_day, district, precinct, slot_time, volunteer_key, row_id, signed_up_at
FROM clean_signups JOIN signup_precincts USING (row_id) JOIN shift_slots USING (row_id)
JOIN half_hours USING (slot_time)
WHERE volunteer_key <> '__' AND district_agrees AND has_greeters
QUALIFY row_number() OVER (PARTITION BY election_day, district, precinct, slot_time, volunteer_key
                           ORDER BY signed_up_at DESC NULLS LAST, row_id) = 1
