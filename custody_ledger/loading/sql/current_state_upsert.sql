WITH said AS (
    SELECT inmate_id, poll_id, 1 AS tie_break, nullif(housing_location, '') AS housing, statute,
        CASE WHEN visiting_information NOT LIKE 'Call for Visit Info%' THEN visiting_information END AS visiting,
        CASE WHEN bail_amount <> 0 THEN {amount: bail_amount, status: NULL::TEXT}
            WHEN bail_status <> '' THEN {amount: NULL, status: bail_status} END AS bond
    FROM booking_records
    UNION ALL BY NAME SELECT inmate_id, poll_id, {amount: amount, status: status} AS bond FROM inmate_bond
    UNION ALL BY NAME SELECT inmate_id, poll_id, statute FROM inmate_charges
    UNION ALL BY NAME SELECT inmate_id, poll_id, location AS housing FROM inmate_housing
    UNION ALL BY NAME SELECT inmate_id, poll_id, v.visitation AS visiting FROM visitation v
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY poll_id, tie_break NULLS FIRST) AS turn FROM said
)
SELECT inmate_id, arg_max(housing, turn) AS housing, arg_max(visiting, turn) AS visiting,
    arg_max(statute, turn) AS statute, arg_max(bond, turn).amount AS bond_amount,
    arg_max(bond, turn).status AS bond_status, max(poll_id) AS last_poll_id
FROM ranked
GROUP BY inmate_id
