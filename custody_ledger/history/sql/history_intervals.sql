WITH versions AS (
    SELECT *, (row_number() OVER w)::INT AS version, lead(poll_id) OVER w AS next_poll_id
    FROM (
        SELECT 'inmate_bond' AS table_name, poll_id, inmate_id, status AS value, amount FROM inmate_bond
        UNION SELECT 'inmate_charges', poll_id, inmate_id, statute, NULL FROM inmate_charges
        UNION SELECT 'inmate_housing', poll_id, inmate_id, location, NULL FROM inmate_housing
        UNION SELECT 'visitation', poll_id, inmate_id, v.visitation, NULL FROM visitation v)
    WINDOW w AS (PARTITION BY table_name, inmate_id ORDER BY poll_id)
)
SELECT table_name, v.poll_id, v.inmate_id, version, value, amount, next_poll_id,
    own.checked AS valid_from, later.checked AS valid_to
FROM versions v
LEFT JOIN poll own ON own.poll_id = v.poll_id
LEFT JOIN poll later ON later.poll_id = v.next_poll_id
