WITH checks AS (
    SELECT *, timezone('America/Chicago', checked)::DATE AS day FROM poll
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS local_day FROM checks
), stays AS (
    SELECT min(day) AS arrived, min(day) FILTER (status <> 200) AS departed FROM checks GROUP BY inmate_id
), days AS (
    SELECT local_day,
        (SELECT count(*) FROM checks WHERE day = local_day) AS checks,
        (SELECT count(*) FROM stays WHERE arrived = local_day) AS arrivals,
        (SELECT count(*) FROM stays WHERE departed = local_day) AS departures,
        (SELECT count(*) FROM stays WHERE arrived <= local_day AND (departed IS NULL OR departed > local_day))
            AS population
    FROM calendar
)
SELECT *, (SELECT avg(population) FROM days e WHERE d.local_day - e.local_day BETWEEN 0 AND 6) AS population_7d
FROM days d
