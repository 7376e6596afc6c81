SELECT inmate_id, CASE
    WHEN min(checked) > (SELECT max(checked) FROM poll) - INTERVAL 24 HOUR
        AND inmate_id IN (SELECT inmate_id FROM inmate_bond)
        AND inmate_id NOT IN (SELECT inmate_id FROM inmate_bond WHERE status IS DISTINCT FROM '*NO BOND*')
    THEN 'priority' ELSE 'routine' END AS tier
FROM poll
WHERE inmate_id NOT IN (SELECT inmate_id FROM poll WHERE status <> 200)
GROUP BY inmate_id
