WITH steps AS (
    SELECT *, lag(status) OVER (PARTITION BY inmate_id ORDER BY poll_id) AS earlier FROM poll
), absences AS (
    SELECT inmate_id, min(poll_id) AS absent_poll_id, max(poll_id) AS last_absence
    FROM poll WHERE status <> 200 GROUP BY inmate_id
)
SELECT inmate_id, absent_poll_id, min(poll_id) AS back_poll_id, count(*) AS later_sightings,
    count(*) FILTER (earlier <> 200) AS comebacks, bool_or(poll_id > last_absence) AS present_now
FROM steps JOIN absences USING (inmate_id)
WHERE status = 200 AND poll_id > absent_poll_id
GROUP BY ALL
