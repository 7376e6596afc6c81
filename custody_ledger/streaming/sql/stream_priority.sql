SELECT inmate_id, min(checked) + INTERVAL 24 HOUR AS expires_at, CASE
    WHEN bool_or(status <> 200) THEN 'gone'
    WHEN inmate_id IN (SELECT inmate_id FROM inmate_bond WHERE status IS DISTINCT FROM '*NO BOND*') THEN 'bond_set'
    WHEN expires_at <= (SELECT max(checked) FROM poll) THEN 'expired'
    ELSE 'priority' END AS state
FROM poll
WHERE inmate_id IN (SELECT inmate_id FROM inmate_bond WHERE status = '*NO BOND*')
GROUP BY inmate_id
