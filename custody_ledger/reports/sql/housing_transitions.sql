WITH kept AS (
    SELECT h.*, split_part(location, '-', 1) AS unit, checked
    FROM inmate_housing h LEFT JOIN poll USING (poll_id)
    QUALIFY location IS DISTINCT FROM lag(location) OVER (PARTITION BY h.inmate_id ORDER BY poll_id)
)
SELECT a.unit AS from_unit, b.unit AS to_unit, count(*) AS moves, count(DISTINCT b.inmate_id) AS bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY a.unit) AS share,
    median((epoch_us(b.checked) - epoch_us(a.checked)) / 3600000000) AS median_hours
FROM kept b ASOF JOIN kept a ON b.inmate_id = a.inmate_id AND b.poll_id > a.poll_id
GROUP BY a.unit, b.unit
