SELECT *, lag(statute) OVER (PARTITION BY inmate_id ORDER BY poll_id) AS previous_statute
FROM (SELECT DISTINCT poll_id, inmate_id, checked, statute, description FROM booking_records)
WHERE statute IS NOT NULL
QUALIFY statute IS DISTINCT FROM previous_statute
