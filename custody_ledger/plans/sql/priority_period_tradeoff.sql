WITH bonds AS (
    SELECT b.inmate_id, min(checked) FILTER (b.status = '*NO BOND*') AS denied_at,
        min(checked) FILTER (b.status IS DISTINCT FROM '*NO BOND*') AS set_at
    FROM inmate_bond b JOIN poll USING (poll_id)
    GROUP BY b.inmate_id
), stays AS (
    SELECT inmate_id, min(checked) AS started, coalesce(min(checked) FILTER (status <> 200), max(checked)) AS ended
    FROM poll GROUP BY inmate_id
), waits AS (
    SELECT (epoch_us(least(set_at, ended)) - epoch_us(started)) // 60000000 AS waited, set_at <= ended AS bonded,
        unnest(range(6, 169, 6))::INT AS period_hours
    FROM stays JOIN bonds USING (inmate_id)
    WHERE denied_at < coalesce(set_at, 'infinity')
)
SELECT period_hours, count(*) FILTER (bonded AND waited < 60 * period_hours) AS bonds_caught,
    count(*) FILTER (bonded AND waited >= 60 * period_hours) AS bonds_missed,
    sum(least(waited, 60 * period_hours)) / 60 AS priority_hours
FROM waits
WHERE waited >= 0
GROUP BY period_hours
