-- uses: clean_signups signup_precincts latest_signup_per_volunteer shift_slots half_hours greeter_placement
SELECT row_id, CASE
    WHEN volunteer_key = '__' THEN 'unnamed'
    WHEN row_id NOT IN (SELECT row_id FROM latest_signup_per_volunteer) THEN 'superseded'
    WHEN row_id NOT IN (SELECT row_id FROM shift_slots) THEN 'no_slots'
    WHEN precinct IS NULL THEN 'unmatched'
    WHEN precinct NOT IN (SELECT precinct FROM precinct_master) THEN 'unknown_precinct'
    WHEN NOT district_agrees THEN 'wrong_district'
    WHEN row_id NOT IN (SELECT row_id FROM shift_slots JOIN half_hours USING (slot_time) WHERE has_greeters)
        THEN 'off_grid'
    WHEN won IS NULL THEN 'outranked'
    ELSE 'placed' END AS outcome, coalesce(won, 0) AS seats
FROM clean_signups JOIN signup_precincts USING (row_id)
LEFT JOIN (SELECT row_id, count(*) AS won FROM greeter_placement GROUP BY row_id) USING (row_id)
