-- uses: slot_claims half_hours precinct_master greeter_seats
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY district, precinct, slot_time ORDER BY signed_up_at DESC NULLS LAST, row_id) AS place
    FROM slot_claims JOIN half_hours USING (slot_time) SEMI JOIN precinct_master USING (district, precinct)
    WHERE volunteer_key <> '__' AND has_greeters
)
SELECT district, precinct, slot_time, greeter_seats.*, volunteer_key, row_id
FROM ranked JOIN greeter_seats ON seat_rank = place
