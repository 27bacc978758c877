-- uses: stored_master clean_signups
WITH runs(run_at) AS (
    VALUES (TIMESTAMP '2025-01-01'), (TIMESTAMP '2026-01-01')
), entries AS (
    SELECT TIMESTAMP '2025-01-01' AS merged_at, * EXCLUDE (line_no) FROM stored_master
    UNION ALL
    SELECT run_at, volunteer_key, first_name, last_name, email, phone, 1, signed_up_at, signed_up_at
    FROM runs JOIN clean_signups ON signed_up_at IS NULL OR signed_up_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, volunteer_key ORDER BY signed_up_at DESC NULLS LAST, row_id) = 1
)
SELECT strftime(run_at, '%Y%m%d_%H%M%S') AS run_stamp, volunteer_key, first_name, last_name, email, phone,
       max(past_volunteer_count) AS past_volunteer_count, min(first_signup_date) AS first_signup_date,
       max(last_signup_date) AS last_signup_date, run_at = TIMESTAMP '2026-01-01' AS is_current
FROM runs JOIN entries ON merged_at <= run_at
WHERE volunteer_key || first_name || last_name || email || phone IS NOT NULL
GROUP BY ALL
