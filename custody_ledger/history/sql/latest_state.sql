SELECT inmate_id, b.amount AS bond_amount, b.status AS bond_status, c.statute, c.description,
    d.date AS hearing_date, d.location AS hearing_location, h.location AS housing, v.visitation AS visiting,
    greatest(b.poll_id, c.poll_id, d.poll_id, h.poll_id, v.poll_id) AS last_poll_id
FROM (SELECT DISTINCT ON (inmate_id) * FROM inmate_bond ORDER BY poll_id DESC) b
FULL JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_charges ORDER BY poll_id DESC) c USING (inmate_id)
FULL JOIN (SELECT DISTINCT ON (inmate_id) * FROM court_date ORDER BY poll_id DESC) d USING (inmate_id)
FULL JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_housing ORDER BY poll_id DESC) h USING (inmate_id)
FULL JOIN (SELECT DISTINCT ON (inmate_id) * FROM visitation ORDER BY poll_id DESC) v USING (inmate_id)
