WITH amended AS (
    SELECT *, lag(statute) OVER (PARTITION BY inmate_id ORDER BY poll_id) AS from_statute
    FROM (SELECT DISTINCT * FROM inmate_charges)
    QUALIFY statute <> from_statute
)
SELECT from_statute, statute AS to_statute, count(*) AS amendments, count(DISTINCT a.inmate_id) AS bookings,
    count(*) FILTER (n.amount < o.amount) AS bond_lowered, count(*) FILTER (n.amount > o.amount) AS bond_raised
FROM amended a
ASOF LEFT JOIN inmate_bond o ON a.inmate_id = o.inmate_id AND a.poll_id > o.poll_id
ASOF LEFT JOIN inmate_bond n ON a.inmate_id = n.inmate_id AND a.poll_id >= n.poll_id
GROUP BY ALL
