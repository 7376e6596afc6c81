WITH shown AS (
    UNPIVOT (
        SELECT poll_id, inmate_id, COLUMNS('^(name|date_of_birth|race|sex|height|weight|booked_date)$')::TEXT
        FROM booking_records)
    ON COLUMNS(* EXCLUDE (poll_id, inmate_id)) INTO NAME field VALUE latest_value
), held AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE _created_at)::TEXT FROM inmate)
    ON COLUMNS(* EXCLUDE inmate_id) INTO NAME field VALUE stored_value
), newest AS (
    SELECT inmate_id, max(poll_id) AS last_poll_id FROM booking_records JOIN inmate USING (inmate_id) GROUP BY ALL
)
SELECT inmate_id, field, stored_value, latest_value, min(poll_id) AS first_poll_id
FROM shown JOIN newest USING (inmate_id) LEFT JOIN held USING (inmate_id, field)
WHERE stored_value IS DISTINCT FROM latest_value
GROUP BY ALL
HAVING bool_or(poll_id = last_poll_id)
