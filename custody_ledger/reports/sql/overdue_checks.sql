WITH steps AS (
    SELECT *, epoch_us(checked) - lag(epoch_us(checked)) OVER (PARTITION BY inmate_id ORDER BY checked) AS gap,
        max(epoch_us(checked)) OVER () - epoch_us(checked) AS idle
    FROM poll
)
SELECT inmate_id, min(idle) // 1000000 AS idle_seconds, max(gap) // 1000000 AS longest_gap_seconds,
    count(*) FILTER (gap > 72 * 3600000000) AS long_gaps, min(idle) > 72 * 3600000000 AS overdue_now
FROM steps
GROUP BY inmate_id
HAVING bool_and(status = 200) AND (overdue_now OR long_gaps > 0)
