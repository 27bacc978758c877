-- uses: clean_signups item_time_ranges
WITH shifts AS (
    SELECT row_id, start_at::DATE AS day,
           coalesce(start_minute * 60, epoch(start_at::TIME))::BIGINT AS from_second,
           coalesce(end_minute * 60, epoch(end_at::TIME))::BIGINT AS to_second
    FROM clean_signups JOIN item_time_ranges USING (row_id)
    WHERE start_at IS NOT NULL
), slots AS (
    SELECT row_id,
           day + to_seconds(unnest(range(greatest(from_second, 19800), least(to_second, 68400), 1800))) AS slot_start
    FROM shifts
    WHERE to_second IS NOT NULL
)
SELECT row_id, slot_start, strftime(slot_start, '%-I:%M %p') AS slot_time FROM slots
