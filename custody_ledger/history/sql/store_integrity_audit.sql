WITH histories AS (
    SELECT 'inmate_bond' AS table_name, poll_id, inmate_id FROM inmate_bond
    UNION ALL SELECT 'inmate_charges', poll_id, inmate_id FROM inmate_charges
    UNION ALL SELECT 'court_date', poll_id, inmate_id FROM court_date
    UNION ALL SELECT 'inmate_housing', poll_id, inmate_id FROM inmate_housing
    UNION ALL SELECT 'visitation', poll_id, inmate_id FROM visitation
)
SELECT 'poll' AS table_name, poll_id, 'unregistered' AS finding, inmate_id
FROM poll ANTI JOIN inmate USING (inmate_id)
UNION SELECT table_name, poll_id, 'unregistered', inmate_id FROM histories ANTI JOIN inmate USING (inmate_id)
UNION SELECT table_name, poll_id, 'repeated', inmate_id FROM histories GROUP BY ALL HAVING count(*) > 1
UNION SELECT table_name, poll_id, 'no_check', inmate_id FROM histories ANTI JOIN poll USING (poll_id)
UNION SELECT table_name, poll_id, 'absent_check', h.inmate_id
FROM histories h JOIN poll p USING (poll_id) WHERE p.status <> 200
UNION SELECT table_name, poll_id, 'other_id', h.inmate_id
FROM histories h JOIN poll p USING (poll_id) WHERE p.inmate_id <> h.inmate_id
UNION SELECT 'inmate_bond', poll_id, 'bond_shape', inmate_id
FROM inmate_bond WHERE (amount IS NULL) = (status IS NULL)
