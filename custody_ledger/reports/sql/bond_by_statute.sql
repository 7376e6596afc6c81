SELECT statute, count(*) AS bookings, count(*) FILTER (b.status = '*NO BOND*') AS no_bond_first,
    count(a.amount) AS with_amount, sum(a.amount) AS total_amount, quantile_cont(a.amount::DOUBLE, 0.25) AS p25,
    quantile_cont(a.amount::DOUBLE, 0.5) AS median, quantile_cont(a.amount::DOUBLE, 0.75) AS p75
FROM (SELECT DISTINCT ON (inmate_id) * FROM inmate_charges ORDER BY poll_id)
LEFT JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_bond ORDER BY poll_id) b USING (inmate_id)
LEFT JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_bond WHERE amount IS NOT NULL ORDER BY poll_id) a
    USING (inmate_id)
GROUP BY statute
