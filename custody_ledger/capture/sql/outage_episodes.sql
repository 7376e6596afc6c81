WITH requests AS (
    SELECT DISTINCT poll_id, inmate_id, to_timestamp(epoch_us(checked) // 600000000 * 600) AS opens,
        http_status IS NULL OR (http_status >= 400 AND http_status <> 500) AS failed
    FROM responses
), bad AS (
    SELECT opens FROM requests GROUP BY opens HAVING avg(failed::INT) >= 0.5
), episodes AS (
    SELECT opens AS started FROM bad WHERE opens - INTERVAL 10 MINUTE NOT IN (SELECT opens FROM bad)
)
SELECT started, max(opens) + INTERVAL 10 MINUTE AS ended, count(*) AS requests,
    count(*) FILTER (failed) AS failures, count(DISTINCT inmate_id) FILTER (failed) AS bookings_hit
FROM requests JOIN bad USING (opens) ASOF JOIN episodes ON opens >= started
GROUP BY started
