WITH observed AS (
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
), held AS (
    SELECT 'bond' AS history, poll_id, inmate_id, status AS value, NULL::TEXT AS description, amount,
        NULL::DATE AS date
    FROM inmate_bond
    UNION SELECT 'charges', poll_id, inmate_id, statute, description, NULL, NULL FROM inmate_charges
    UNION SELECT 'court', poll_id, inmate_id, location, NULL, NULL, date FROM court_date
    UNION SELECT 'housing', poll_id, inmate_id, location, NULL, NULL, NULL FROM inmate_housing
    UNION SELECT 'visitation', poll_id, inmate_id, v.visitation, NULL, NULL, NULL FROM visitation v
), continued AS (
    SELECT * FROM held
    UNION ALL
    SELECT * FROM observed o WHERE NOT EXISTS (
        SELECT 1 FROM held h WHERE h.history = o.history AND h.inmate_id = o.inmate_id AND h.poll_id >= o.poll_id)
)
SELECT * FROM continued
QUALIFY CASE WHEN history = 'court'
    THEN poll_id = min(poll_id) OVER (PARTITION BY history, inmate_id, date, value)
    ELSE [value, amount::TEXT] IS DISTINCT FROM
        lag([value, amount::TEXT]) OVER (PARTITION BY history, inmate_id ORDER BY poll_id) END
EXCEPT SELECT * FROM held
