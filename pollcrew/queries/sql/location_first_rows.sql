SELECT location_text, min(row_id) AS first_row_id FROM signups GROUP BY location_text
