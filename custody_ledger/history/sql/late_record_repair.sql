WITH lateness AS (
    SELECT DISTINCT poll_id, EXISTS (
        SELECT 1 FROM booking_records e
        WHERE e.inmate_id = r.inmate_id AND e.batch_no < r.batch_no AND e.poll_id > r.poll_id) AS is_late
    FROM booking_records r
), observed AS (
    SELECT 'charges' AS history, poll_id, inmate_id, statute AS value, description,
        NULL::DECIMAL(18, 2) AS amount, NULL::DATE AS date
    FROM booking_records WHERE statute IS NOT NULL
    UNION SELECT 'bond', poll_id, inmate_id, NULL, NULL, bail_amount, NULL
    FROM booking_records WHERE bail_amount <> 0
    UNION SELECT 'bond', poll_id, inmate_id, bail_status, NULL, NULL, NULL
    FROM booking_records WHERE coalesce(bail_amount, 0) = 0 AND bail_status <> ''
    UNION SELECT 'court', poll_id, inmate_id, courthouse_location, NULL, NULL, next_court_date
    FROM booking_records WHERE next_court_date IS NOT NULL
    UNION SELECT 'housing', poll_id, inmate_id, housing_location, NULL, NULL, NULL
    FROM booking_records WHERE housing_location <> ''
    UNION SELECT 'visitation', poll_id, inmate_id, visiting_information, NULL, NULL, NULL
    FROM booking_records WHERE visiting_information NOT LIKE 'Call for Visit Info%'
), loads AS (
    SELECT *, 'insert' AS action FROM observed JOIN lateness USING (poll_id)
    UNION ALL SELECT *, 'delete' FROM observed JOIN lateness USING (poll_id) WHERE NOT is_late
), kept AS (
    SELECT * FROM loads
    QUALIFY CASE WHEN history = 'court'
        THEN poll_id = min(poll_id) OVER (PARTITION BY action, history, inmate_id, date, value)
        ELSE [value, amount::TEXT] IS DISTINCT FROM
            lag([value, amount::TEXT]) OVER (PARTITION BY action, history, inmate_id ORDER BY poll_id) END
)
SELECT history, poll_id, inmate_id, action, is_late
FROM kept
QUALIFY count(*) OVER (PARTITION BY history, poll_id) = 1
