WITH placed AS (
    SELECT DISTINCT poll_id, inmate_id, checked, housing_location AS location
    FROM booking_records WHERE housing_location <> ''
), moves AS (
    SELECT *, lag(location) OVER (PARTITION BY inmate_id ORDER BY poll_id) AS previous_location
    FROM placed QUALIFY location IS DISTINCT FROM previous_location
)
SELECT m.*, count(*) AS sightings, max(p.poll_id) AS last_poll_id
FROM placed p ASOF JOIN moves m ON p.inmate_id = m.inmate_id AND p.poll_id >= m.poll_id
GROUP BY ALL
