WITH announced AS (
    SELECT DISTINCT ON (inmate_id) * FROM booking_records ANTI JOIN inmate USING (inmate_id)
    WHERE origin = 'intake'
    ORDER BY batch_no, poll_id
)
SELECT a.inmate_id, poll_id, batch_no, name, statute, count(i.inmate_id) AS earlier_bookings,
    max(i.booked_date) AS last_booked
FROM announced a LEFT JOIN inmate i USING (name, date_of_birth)
GROUP BY ALL
