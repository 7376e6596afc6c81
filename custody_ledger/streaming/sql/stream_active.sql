SELECT inmate_id, bool_and(status = 200) AS active, count(*) AS checks, max(checked) AS last_checked,
    min(checked) FILTER (status <> 200) AS left_at
FROM poll
GROUP BY inmate_id
