SELECT minute::INT AS minute, strftime(TIMESTAMP '2000-01-01' + to_minutes(minute), '%-I:%M %p') AS slot_time,
       minute BETWEEN 360 AND 1110 AS has_greeters
FROM range(330, 1141, 30) t(minute)
