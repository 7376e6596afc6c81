WITH RECURSIVE serials AS (
    SELECT try_strptime(left(inmate_id, 9), '%Y-%m%d')::DATE AS day, substr(inmate_id, 10)::INT AS seq,
        min(poll_id) FILTER (http_status < 400) AS hit,
        hit IS NULL AND bool_or(http_status IS DISTINCT FROM 500) AS failed
    FROM responses
    WHERE origin = 'intake'
        AND regexp_full_match(inmate_id, '\d{4}-\d{7,13}') AND inmate_id NOT LIKE '0000%' AND day IS NOT NULL
    GROUP BY day, seq
), starts AS (
    SELECT day, coalesce(c.seq, 0) AS old_seq
    FROM (SELECT DISTINCT day FROM serials) FULL JOIN scan_cursor c USING (day)
), walk AS (
    SELECT day, old_seq AS seq, false AS failed FROM starts
    UNION ALL
    SELECT s.day, min(s.seq), arg_min(s.failed, s.seq)
    FROM walk w JOIN serials s ON s.day = w.day AND s.seq - w.seq::BIGINT BETWEEN 1 AND 20
    WHERE NOT w.failed AND (s.failed OR s.hit IS NOT NULL)
    GROUP BY s.day
), ends AS (
    SELECT day, min(seq) AS old_seq, max(seq) FILTER (NOT failed) AS new_seq, bool_or(failed) AS broke
    FROM walk GROUP BY day
)
SELECT day, old_seq, new_seq, count(hit) FILTER (seq > old_seq AND seq <= new_seq) AS reached,
    count(hit) FILTER (seq > new_seq) AS stranded,
    strftime(day, '%Y-%m%d') || printf('%03d', new_seq::BIGINT + 1) AS next_id
FROM ends LEFT JOIN serials USING (day)
GROUP BY day, old_seq, new_seq
