-- uses: location_matches location_first_rows
SELECT (row_number() OVER (ORDER BY signups DESC, first_row_id))::INT AS list_rank, location_text, signups
FROM location_matches JOIN location_first_rows USING (location_text)
WHERE match_type = 'no_match'
QUALIFY list_rank <= 30
