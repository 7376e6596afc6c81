SELECT inmate_id, next_court_date AS date, courthouse_location AS location, min(r.poll_id) AS poll_id,
    arg_min(r.checked, r.poll_id) AS checked, max(r.poll_id) AS last_poll_id,
    count(DISTINCT r.poll_id) AS sightings
FROM booking_records r
WHERE next_court_date IS NOT NULL
GROUP BY ALL
