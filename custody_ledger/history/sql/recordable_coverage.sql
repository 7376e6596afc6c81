WITH gates AS (
    SELECT DISTINCT poll_id, inmate_id, timezone('America/Chicago', checked)::DATE AS local_day,
        statute IS NOT NULL AS charges,
        coalesce(bail_amount, 0) <> 0 OR coalesce(bail_status, '') <> '' AS bond,
        next_court_date IS NOT NULL AS court,
        housing_location <> '' AS housing,
        visiting_information NOT LIKE 'Call for Visit Info%' AS visitation
    FROM booking_records
)
SELECT local_day, history, count(*) AS records, count(*) FILTER (passes) AS recordable,
    count(DISTINCT inmate_id) - count(DISTINCT inmate_id) FILTER (passes) AS silent_bookings
FROM (UNPIVOT gates ON charges, bond, court, housing, visitation INTO NAME history VALUE passes)
GROUP BY ALL
