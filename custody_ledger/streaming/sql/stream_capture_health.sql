WITH requests AS (
    SELECT DISTINCT poll_id, origin, http_status, epoch_us(checked) // 900000000 AS quarter_hour FROM responses
)
SELECT to_timestamp((quarter_hour - back) * 900) AS window_start, origin, count(*) AS requests,
    count(*) FILTER (http_status < 400) AS present, count(*) FILTER (http_status = 500) AS absent,
    count(*) FILTER (http_status IS NULL OR (http_status >= 400 AND http_status <> 500)) AS failures
FROM (SELECT *, unnest(range(4)) AS back FROM requests)
GROUP BY ALL
