WITH bookings AS (
    SELECT coalesce(nullif(race, ''), 'unknown') AS race, coalesce(nullif(sex, ''), 'unknown') AS sex, denied,
        avg(denied::INT) OVER (PARTITION BY statute) AS usual_denial,
        ln(amount) - avg(ln(amount)) OVER (PARTITION BY statute) AS log_quotient
    FROM inmate
    JOIN (
        SELECT inmate_id, first(statute ORDER BY poll_id) AS statute FROM inmate_charges GROUP BY inmate_id
    ) USING (inmate_id)
    JOIN (
        SELECT inmate_id, first(status ORDER BY poll_id) IS NOT DISTINCT FROM '*NO BOND*' AS denied,
            first(amount::DOUBLE ORDER BY poll_id) FILTER (amount > 0) AS amount
        FROM inmate_bond GROUP BY inmate_id
    ) USING (inmate_id)
)
SELECT race, sex, count(*) AS bookings, count(*) FILTER (denied) AS denied, sum(usual_denial) AS expected_denied,
    count(log_quotient) AS with_amount, exp(avg(log_quotient)) AS amount_ratio,
    amount_ratio / exp(1.96 * stddev_samp(log_quotient) / sqrt(with_amount)) AS ratio_low,
    amount_ratio * exp(1.96 * stddev_samp(log_quotient) / sqrt(with_amount)) AS ratio_high
FROM bookings
GROUP BY race, sex
