WITH histories AS (
    SELECT 'inmate_bond' AS table_name, poll_id, inmate_id FROM inmate_bond
    UNION ALL SELECT 'inmate_charges', poll_id, inmate_id FROM inmate_charges
    UNION ALL SELECT 'court_date', poll_id, inmate_id FROM court_date
    UNION ALL SELECT 'inmate_housing', poll_id, inmate_id FROM inmate_housing
    UNION ALL SELECT 'visitation', poll_id, inmate_id FROM visitation
), rechecks AS (
    SELECT *, ((epoch_us(checked) - epoch_us(min(checked) OVER w)) // 86400000000)::INT AS age_days,
        poll_id IN (SELECT poll_id FROM inmate_bond) AS bond_changed,
        poll_id IN (SELECT poll_id FROM histories) AS changed
    FROM poll
    WINDOW w AS (PARTITION BY inmate_id)
    QUALIFY poll_id > min(poll_id) OVER w
)
SELECT b.status IS NOT DISTINCT FROM '*NO BOND*' AS no_bond_first, age_days, count(*) AS checks,
    count(*) FILTER (r.status <> 200) AS absences, count(*) FILTER (bond_changed) AS bond_changes,
    count(*) FILTER (changed) AS any_changes, avg(changed::INT) AS change_rate
FROM rechecks r
LEFT JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_bond ORDER BY poll_id) b USING (inmate_id)
GROUP BY ALL
