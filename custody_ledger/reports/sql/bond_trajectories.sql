WITH steps AS (
    SELECT *, lag(amount) OVER w AS earlier, row_number() OVER w AS turn
    FROM (SELECT DISTINCT * FROM inmate_bond)
    WINDOW w AS (PARTITION BY inmate_id ORDER BY poll_id)
)
SELECT inmate_id, arg_min(amount, poll_id) AS first_amount, arg_max(amount, poll_id) AS last_amount,
    count(*) FILTER (amount < earlier) AS reductions, count(*) FILTER (amount > earlier) AS raises,
    count(amount) FILTER (earlier IS NULL AND turn > 1) AS grants,
    count(earlier) FILTER (amount IS NULL) AS revocations,
    last(amount ORDER BY poll_id) IS NULL AS ends_without_bond
FROM steps
GROUP BY inmate_id
