WITH happened AS (
    SELECT inmate_id, min(poll_id) AS poll_id, 'arrival' AS kind FROM poll GROUP BY inmate_id
    UNION SELECT inmate_id, min(poll_id), 'departure' FROM poll WHERE status <> 200 GROUP BY inmate_id
    UNION SELECT inmate_id, poll_id, 'bond' FROM inmate_bond
    UNION SELECT inmate_id, poll_id, 'charges' FROM inmate_charges
    UNION SELECT inmate_id, poll_id, 'court' FROM court_date
    UNION SELECT inmate_id, poll_id, 'housing' FROM inmate_housing
    UNION SELECT inmate_id, poll_id, 'visitation' FROM visitation
)
SELECT inmate_id, name, count(kind) AS events, coalesce(string_agg(kind, '>' ORDER BY poll_id, kind), '') AS kinds,
    max(poll_id) AS last_poll_id
FROM inmate LEFT JOIN happened USING (inmate_id)
GROUP BY ALL
