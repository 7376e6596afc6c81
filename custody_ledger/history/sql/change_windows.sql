WITH spoken AS (
    SELECT 'inmate_charges' AS table_name, poll_id, inmate_id, checked, statute AS shown
    FROM booking_records WHERE statute IS NOT NULL
    UNION SELECT 'inmate_bond', poll_id, inmate_id, checked, coalesce(nullif(bail_amount, 0)::TEXT, '=' || bail_status)
    FROM booking_records WHERE bail_amount <> 0 OR bail_status <> ''
    UNION SELECT 'court_date', poll_id, inmate_id, checked, next_court_date || ' ' || courthouse_location
    FROM booking_records WHERE next_court_date IS NOT NULL
    UNION SELECT 'inmate_housing', poll_id, inmate_id, checked, housing_location
    FROM booking_records WHERE housing_location <> ''
    UNION SELECT 'visitation', poll_id, inmate_id, checked, visiting_information
    FROM booking_records WHERE visiting_information NOT LIKE 'Call for Visit Info%'
)
SELECT own.table_name, own.poll_id, own.inmate_id, earlier.checked AS unseen_at, own.checked AS seen_at,
    (epoch_us(own.checked) - epoch_us(earlier.checked)) // 1000000 AS window_seconds
FROM spoken own
ASOF LEFT JOIN spoken earlier
    ON own.table_name = earlier.table_name AND own.inmate_id = earlier.inmate_id AND own.poll_id > earlier.poll_id
WHERE own.shown IS DISTINCT FROM earlier.shown
QUALIFY own.table_name <> 'court_date'
    OR own.poll_id = min(own.poll_id) OVER (PARTITION BY own.table_name, own.inmate_id, own.shown)
