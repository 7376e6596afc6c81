WITH checks AS (
    SELECT *, min(checked) FILTER (status <> 200) OVER (PARTITION BY inmate_id) AS ended FROM poll
)
SELECT inmate_id, min(checked) AS started,
    max(checked) FILTER (status = 200 AND (ended IS NULL OR checked <= ended)) AS last_present, ended,
    coalesce((epoch_us(last_present) - epoch_us(started)) // 1000000, 0) AS min_seconds,
    (epoch_us(ended) - epoch_us(started)) // 1000000 AS max_seconds
FROM checks
GROUP BY inmate_id, ended
