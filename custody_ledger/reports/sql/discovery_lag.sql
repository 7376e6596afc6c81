WITH found AS (
    SELECT booked_date, timezone('America/Chicago', _created_at)::DATE - booked_date AS days,
        (SELECT list(status ORDER BY poll_id)[2] FROM poll p WHERE p.inmate_id = i.inmate_id) AS second_status
    FROM inmate i
)
SELECT booked_date, count(*) AS bookings, count(*) FILTER (days <= 0) AS same_day,
    count(*) FILTER (days = 1) AS next_day, count(*) FILTER (days > 1) AS later, max(days)::INT AS max_lag_days,
    count(*) FILTER (second_status <> 200) AS gone_at_recheck
FROM found
GROUP BY booked_date
