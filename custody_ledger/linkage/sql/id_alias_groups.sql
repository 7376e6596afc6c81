WITH RECURSIVE histories AS (
    SELECT 'inmate_bond' AS table_name, poll_id, inmate_id FROM inmate_bond
    UNION ALL SELECT 'inmate_charges', poll_id, inmate_id FROM inmate_charges
    UNION ALL SELECT 'court_date', poll_id, inmate_id FROM court_date
    UNION ALL SELECT 'inmate_housing', poll_id, inmate_id FROM inmate_housing
    UNION ALL SELECT 'visitation', poll_id, inmate_id FROM visitation
), redirects AS (
    SELECT poll_id, p.inmate_id AS asked, h.inmate_id AS shown
    FROM poll p JOIN histories h USING (poll_id) WHERE asked <> shown
), links AS (
    SELECT asked AS one, shown AS other FROM redirects UNION SELECT shown, asked FROM redirects
), reach AS (
    SELECT one AS inmate_id, one AS linked FROM links
    UNION SELECT inmate_id, other FROM reach JOIN links ON linked = one
)
SELECT inmate_id, min(linked) AS group_id, count(*) AS group_size,
    (SELECT first(shown ORDER BY poll_id DESC, shown) FROM redirects WHERE asked = inmate_id) AS points_to
FROM reach
GROUP BY inmate_id
