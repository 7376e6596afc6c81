WITH dated AS (
    SELECT h.inmate_id, location, p.checked AS since,
        coalesce(lead(p.checked) OVER (PARTITION BY h.inmate_id ORDER BY poll_id),
            (SELECT max(checked) FROM poll o WHERE o.inmate_id = h.inmate_id AND o.status = 200)) AS till
    FROM (SELECT DISTINCT * FROM inmate_housing) h JOIN poll p USING (poll_id)
), spells AS (
    SELECT * FROM dated WHERE since < till
), shared AS (
    SELECT location, a.inmate_id AS id_a, b.inmate_id AS id_b, greatest(a.since, b.since) AS since,
        least(a.till, b.till) AS till
    FROM spells a JOIN spells b USING (location)
    WHERE location LIKE '%-%' AND a.inmate_id <> b.inmate_id AND a.since < b.till AND b.since < a.till
)
SELECT location, id_a, id_b, min(since) AS first_together, max(till) AS last_together,
    (sum(epoch_us(till) - epoch_us(since)) // 1000000)::BIGINT AS shared_seconds
FROM shared
WHERE id_a < id_b
GROUP BY ALL
