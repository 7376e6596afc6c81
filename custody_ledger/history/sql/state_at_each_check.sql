SELECT p.poll_id, p.inmate_id, b.amount AS bond_amount, b.status AS bond_status, c.statute,
    d.date AS hearing_date, h.location AS housing, v.visitation AS visiting
FROM poll p
ASOF LEFT JOIN inmate_bond b ON p.inmate_id = b.inmate_id AND p.poll_id >= b.poll_id
ASOF LEFT JOIN inmate_charges c ON p.inmate_id = c.inmate_id AND p.poll_id >= c.poll_id
ASOF LEFT JOIN court_date d ON p.inmate_id = d.inmate_id AND p.poll_id >= d.poll_id
ASOF LEFT JOIN inmate_housing h ON p.inmate_id = h.inmate_id AND p.poll_id >= h.poll_id
ASOF LEFT JOIN visitation v ON p.inmate_id = v.inmate_id AND p.poll_id >= v.poll_id
WHERE p.status = 200
