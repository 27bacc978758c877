-- uses: latest_signup_per_volunteer shift_slots location_matches
SELECT location_text, count(DISTINCT row_id) AS signups
FROM latest_signup_per_volunteer JOIN shift_slots USING (row_id) JOIN location_matches USING (location_text)
WHERE match_type = 'no_match'
GROUP BY location_text
