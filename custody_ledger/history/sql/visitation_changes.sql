SELECT *, lag(visitation) OVER (PARTITION BY inmate_id ORDER BY poll_id) AS previous_visitation
FROM (SELECT DISTINCT poll_id, inmate_id, checked, visiting_information AS visitation FROM booking_records)
WHERE visitation NOT LIKE 'Call for Visit Info%'
QUALIFY visitation IS DISTINCT FROM previous_visitation
