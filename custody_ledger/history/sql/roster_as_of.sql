WITH known AS (
    SELECT * FROM poll WHERE checked <= (SELECT max(checked) FROM poll) - INTERVAL 720 HOUR
), held AS (
    SELECT inmate_id, min(checked) AS first_checked FROM known GROUP BY inmate_id HAVING bool_and(status = 200)
),
h AS (SELECT DISTINCT ON (inmate_id) * FROM inmate_housing SEMI JOIN known USING (poll_id) ORDER BY poll_id DESC),
c AS (SELECT DISTINCT ON (inmate_id) * FROM inmate_charges SEMI JOIN known USING (poll_id) ORDER BY poll_id DESC),
b AS (SELECT DISTINCT ON (inmate_id) * FROM inmate_bond SEMI JOIN known USING (poll_id) ORDER BY poll_id DESC)
SELECT inmate_id, name, first_checked, location AS housing, statute, amount AS bond_amount, status AS bond_status
FROM held LEFT JOIN inmate USING (inmate_id)
LEFT JOIN h USING (inmate_id) LEFT JOIN c USING (inmate_id) LEFT JOIN b USING (inmate_id)
