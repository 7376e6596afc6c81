WITH steps AS (
    SELECT *, lag(date) OVER w AS old_date, lag(location) OVER w AS old_location,
        date - lag(date) OVER (PARTITION BY inmate_id ORDER BY date) AS wait
    FROM (SELECT DISTINCT ON (inmate_id, date, location) * FROM court_date ORDER BY poll_id)
    WINDOW w AS (PARTITION BY inmate_id ORDER BY poll_id)
)
SELECT inmate_id, count(DISTINCT date) AS hearings, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (date > old_date) AS continuances, count(*) FILTER (date < old_date) AS moved_earlier,
    count(*) FILTER (location <> old_location) AS venue_changes, nullif(max(wait), 0)::INT AS longest_wait_days
FROM steps
GROUP BY inmate_id
