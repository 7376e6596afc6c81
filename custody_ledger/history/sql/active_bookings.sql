SELECT inmate_id, count(*) AS checks, min(checked) AS first_checked, max(checked) AS last_checked
FROM poll
GROUP BY inmate_id
HAVING bool_and(status = 200)
