SELECT inmate_id, count(DISTINCT p.poll_id) AS checks, count(DISTINCT b.poll_id) AS bond_rows,
    min(checked) AS first_checked, bool_and(p.status = 200) AS all_present,
    bool_and(b.status IS NOT DISTINCT FROM '*NO BOND*') AS all_no_bond
FROM poll p JOIN inmate_bond b USING (inmate_id)
GROUP BY inmate_id
