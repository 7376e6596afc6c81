WITH tiers AS (
    SELECT inmate_id, CASE
        WHEN min(checked) > (SELECT max(checked) FROM poll) - INTERVAL 24 HOUR
            AND inmate_id IN (SELECT inmate_id FROM inmate_bond)
            AND inmate_id NOT IN (SELECT inmate_id FROM inmate_bond WHERE status IS DISTINCT FROM '*NO BOND*')
        THEN 'priority' ELSE 'routine' END AS tier
    FROM poll
    WHERE inmate_id NOT IN (SELECT inmate_id FROM poll WHERE status <> 200)
    GROUP BY inmate_id
), lists AS (
    SELECT coalesce(list(inmate_id ORDER BY inmate_id) FILTER (tier = 'priority'), []) AS p,
        coalesce(list(inmate_id ORDER BY inmate_id) FILTER (tier = 'routine'), []) AS r
    FROM tiers
), sweep AS (
    SELECT CASE WHEN len(p) = 0 THEN r WHEN len(r) = 0 THEN p[1:1]
        ELSE flatten(list_transform(r, lambda id, k: [p[(k - 1) % len(p) + 1], id])) END AS ids
    FROM lists
)
SELECT slot, inmate_id, tier
FROM (SELECT unnest(range(len(ids))) AS slot, unnest(ids) AS inmate_id FROM sweep) JOIN tiers USING (inmate_id)
