WITH bonds AS (
    SELECT poll_id, inmate_id, checked, bail_amount AS amount, NULL AS status
    FROM booking_records WHERE bail_amount <> 0
    UNION
    SELECT poll_id, inmate_id, checked, NULL, bail_status
    FROM booking_records WHERE coalesce(bail_amount, 0) = 0 AND bail_status <> ''
)
SELECT b.*, p.amount AS previous_amount, p.status AS previous_status
FROM bonds b ASOF LEFT JOIN bonds p ON b.inmate_id = p.inmate_id AND b.poll_id > p.poll_id
WHERE b.amount IS DISTINCT FROM p.amount OR b.status IS DISTINCT FROM p.status
