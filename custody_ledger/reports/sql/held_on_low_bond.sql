WITH held AS (
    SELECT inmate_id, min(checked) AS since, max(checked) AS seen
    FROM poll GROUP BY inmate_id HAVING bool_and(status = 200)
)
SELECT inmate_id, statute, (row_number() OVER (PARTITION BY statute ORDER BY since, inmate_id))::INT AS place,
    amount, ((epoch_us(seen) - epoch_us(since)) // 86400000000)::INT AS days_held,
    count(*) OVER (PARTITION BY statute) AS candidates
FROM held
JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_bond ORDER BY poll_id DESC) USING (inmate_id)
LEFT JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_charges ORDER BY poll_id DESC) USING (inmate_id)
WHERE amount > 0 AND amount <= 5000
QUALIFY place <= 10
