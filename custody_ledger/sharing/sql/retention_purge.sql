WITH RECURSIVE histories AS (
    SELECT 1 AS history, poll_id, inmate_id FROM inmate_bond
    UNION SELECT 2, poll_id, inmate_id FROM inmate_charges
    UNION SELECT 3, poll_id, inmate_id FROM court_date
    UNION SELECT 4, poll_id, inmate_id FROM inmate_housing
    UNION SELECT 5, poll_id, inmate_id FROM visitation
), expired AS (
    SELECT inmate_id FROM poll GROUP BY inmate_id
    HAVING last(status ORDER BY poll_id) <> 200
        AND max(checked) + INTERVAL 720 HOURS <= (SELECT max(checked) FROM poll)
), redirects AS (
    SELECT DISTINCT p.inmate_id AS one, h.inmate_id AS other
    FROM poll p JOIN histories h USING (poll_id) WHERE one <> other
), links AS (
    SELECT one, other FROM redirects UNION SELECT other, one FROM redirects
), needed AS (
    SELECT one AS inmate_id FROM links WHERE one NOT IN (FROM expired)
    UNION SELECT other FROM needed JOIN links ON inmate_id = one
)
SELECT inmate_id,
    CASE WHEN inmate_id NOT IN (FROM expired) THEN 'kept' WHEN inmate_id IN (FROM needed) THEN 'deferred'
        ELSE 'erased' END AS outcome,
    rows_before,
    CASE WHEN inmate_id IN (FROM expired EXCEPT FROM needed) THEN 0 ELSE rows_before END AS rows_after
FROM (
    SELECT inmate_id, count(*) AS rows_before
    FROM (SELECT inmate_id FROM inmate UNION ALL SELECT inmate_id FROM poll UNION ALL SELECT inmate_id FROM histories)
    GROUP BY inmate_id
)
