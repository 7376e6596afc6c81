SELECT *, false AS is_new FROM inmate
UNION ALL (
    SELECT DISTINCT ON (inmate_id)
        inmate_id, name, date_of_birth, race, sex, height, weight, booked_date, checked, true
    FROM booking_records ANTI JOIN inmate USING (inmate_id)
    WHERE origin = 'intake'
    ORDER BY poll_id)
