WITH checked_rows AS (
    SELECT DISTINCT 'poll' AS table_name, poll_id, inmate_id, status::TEXT AS value, checked AS instant FROM poll
    UNION BY NAME SELECT 'inmate_bond' AS table_name, poll_id, inmate_id, status AS value, amount FROM inmate_bond
    UNION BY NAME SELECT 'inmate_charges' AS table_name, poll_id, inmate_id, statute AS value FROM inmate_charges
    UNION BY NAME SELECT 'court_date' AS table_name, poll_id, inmate_id, location AS value, date FROM court_date
    UNION BY NAME SELECT 'inmate_housing' AS table_name, poll_id, inmate_id, location AS value FROM inmate_housing
    UNION BY NAME SELECT 'visitation' AS table_name, poll_id, inmate_id, visitation AS value FROM visitation
)
SELECT table_name, dense_rank() OVER (ORDER BY poll_id) AS poll_id, inmate_id, value, amount, date, instant
FROM checked_rows
UNION ALL SELECT 'inmate', 0, inmate_id, name, NULL, date_of_birth, _created_at FROM inmate
