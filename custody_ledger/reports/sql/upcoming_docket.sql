WITH due AS (
    SELECT DISTINCT ON (inmate_id) * FROM court_date
    WHERE date >= (SELECT timezone('America/Chicago', max(checked))::DATE FROM poll)
        AND inmate_id IN (SELECT inmate_id FROM poll GROUP BY inmate_id HAVING bool_and(status = 200))
    ORDER BY date, poll_id DESC
)
SELECT date AS hearing_date, location, count(*) AS bookings, count(*) FILTER (status = '*NO BOND*') AS no_bond,
    coalesce(sum(amount), 0) AS total_bond
FROM due LEFT JOIN (SELECT DISTINCT ON (inmate_id) * FROM inmate_bond ORDER BY poll_id DESC) USING (inmate_id)
GROUP BY ALL
