WITH bookings AS (
    SELECT strftime(booked_date, '%Y-%m') AS m, coalesce(nullif(race, ''), 'unknown') AS r,
        coalesce(nullif(sex, ''), 'unknown') AS s,
        CASE WHEN date_of_birth <= booked_date THEN
            ((strftime(booked_date, '%Y%m%d')::INT - strftime(date_of_birth, '%Y%m%d')::INT) // 100000 * 10)::TEXT
            ELSE 'unknown' END AS a,
        inmate_id IN (SELECT inmate_id FROM poll GROUP BY inmate_id HAVING bool_and(status = 200)) AS held
    FROM inmate
)
SELECT grouping(m, r, s, a)::INT AS rolled_up, coalesce(m, 'all') AS month, coalesce(r, 'all') AS race,
    coalesce(s, 'all') AS sex, coalesce(a, 'all') AS age_band, count(*) AS bookings,
    count(*) FILTER (held) AS still_held
FROM bookings
GROUP BY CUBE (m, r, s, a)
HAVING count(*) > 0
