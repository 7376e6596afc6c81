WITH checks AS (
    SELECT *, timezone('America/Chicago', checked)::DATE AS day FROM poll
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS local_day FROM checks
), held AS (
    SELECT local_day, inmate_id FROM calendar JOIN checks ON day <= local_day
    GROUP BY ALL HAVING bool_and(status = 200)
), placed AS (
    SELECT local_day, inmate_id, arg_max(location, poll_id) AS place
    FROM held JOIN (SELECT h.*, day FROM inmate_housing h JOIN checks USING (poll_id)) USING (inmate_id)
    WHERE day <= local_day
    GROUP BY ALL
)
SELECT local_day, split_part(place, '-', 1) AS unit, sum(people)::BIGINT AS bookings, count(*) AS places,
    max(people) AS fullest
FROM (SELECT local_day, place, count(*) AS people FROM placed GROUP BY ALL)
GROUP BY ALL
