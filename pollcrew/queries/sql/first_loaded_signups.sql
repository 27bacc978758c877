SELECT min(row_id) AS row_id
FROM signups
GROUP BY sign_up, start_datetime, end_datetime, location_text, item_text, first_name, last_name,
         email, phone, phone_type, sign_up_timestamp
