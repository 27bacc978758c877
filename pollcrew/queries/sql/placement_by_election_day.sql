-- uses: daily_claims greeter_seats
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY election_day, district, precinct, slot_time ORDER BY signed_up_at DESC NULLS LAST, row_id) AS place
    FROM daily_claims
)
SELECT election_day, district, precinct, slot_time, greeter_seats.*, volunteer_key, row_id
FROM ranked JOIN greeter_seats ON seat_rank = place
