WITH stays AS (
    SELECT inmate_id, min(checked) FILTER (status <> 200) AS ended,
        ((epoch_us(coalesce(ended, max(checked))) - epoch_us(min(checked))) // 86400000000)::INT AS days
    FROM poll GROUP BY inmate_id
), classed AS (
    SELECT *, CASE WHEN poll_id IS NULL THEN 'none' WHEN status = '*NO BOND*' THEN 'no_bond' ELSE 'amount' END
        AS bond_class
    FROM stays LEFT JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_bond ORDER BY poll_id) USING (inmate_id)
), steps AS (
    SELECT bond_class, days,
        (SELECT count(*) FROM classed o WHERE o.bond_class = c.bond_class AND o.days >= c.days) AS at_risk,
        count(ended) AS departed, count(*) - count(ended) AS censored
    FROM classed c GROUP BY bond_class, days
)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY bond_class ORDER BY days) AS survival FROM steps
