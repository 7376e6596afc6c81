WITH states AS (
    SELECT 'inmate_bond' AS table_name, poll_id, inmate_id, [amount::TEXT, status] AS value FROM inmate_bond
    UNION ALL SELECT 'inmate_charges', poll_id, inmate_id, [statute] FROM inmate_charges
    UNION ALL SELECT 'inmate_housing', poll_id, inmate_id, [location] FROM inmate_housing
    UNION ALL SELECT 'visitation', poll_id, inmate_id, [v.visitation] FROM visitation v
), kept AS (
    SELECT * FROM states
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY table_name, inmate_id ORDER BY poll_id)
)
SELECT k.table_name, k.poll_id, k.inmate_id, count(*) AS stands_for
FROM states s
ASOF JOIN kept k ON s.table_name = k.table_name AND s.inmate_id = k.inmate_id AND s.poll_id >= k.poll_id
GROUP BY ALL
UNION ALL
SELECT 'court_date', min(poll_id), inmate_id, count(*) FROM court_date GROUP BY inmate_id, date, location
