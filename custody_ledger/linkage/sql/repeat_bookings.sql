WITH named AS (
    SELECT *, trim(regexp_replace(upper(name), ' +', ' ', 'g'), ' ') AS spelled
    FROM inmate
    WHERE date_of_birth IS NOT NULL AND spelled NOT IN ('', 'UNKNOWN, UNKNOWN')
), ordered AS (
    SELECT inmate_id, booked_date, (row_number() OVER w)::INT AS booking_number,
        first_value(inmate_id) OVER w AS first_id, lag(inmate_id) OVER w AS previous_id
    FROM named
    WINDOW w AS (PARTITION BY spelled, date_of_birth ORDER BY booked_date, inmate_id)
)
SELECT inmate_id, booking_number, first_id, previous_id,
    (booked_date - (SELECT timezone('America/Chicago', min(checked))::DATE FROM poll p
        WHERE p.inmate_id = previous_id AND status <> 200))::INT AS days_out
FROM ordered
WHERE booking_number > 1
