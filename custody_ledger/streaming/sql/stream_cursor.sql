WITH RECURSIVE serials AS (
    SELECT batch_no, try_strptime(left(inmate_id, 9), '%Y-%m%d')::DATE AS day, substr(inmate_id, 10)::INT AS seq,
        min(poll_id) FILTER (http_status < 400) AS hit,
        hit IS NULL AND bool_or(http_status IS DISTINCT FROM 500) AS failed
    FROM responses
    WHERE origin = 'intake'
        AND regexp_full_match(inmate_id, '\d{4}-\d{7,13}') AND inmate_id NOT LIKE '0000%' AND day IS NOT NULL
    GROUP BY batch_no, day, seq
), passes AS (
    SELECT batch_no, day, row_number() OVER (PARTITION BY day ORDER BY batch_no) AS turn,
        coalesce(list(seq ORDER BY seq) FILTER (hit IS NOT NULL), []) AS hits,
        coalesce(list(seq) FILTER (failed), []) AS failures
    FROM serials GROUP BY batch_no, day
), walk AS (
    SELECT day, 0::BIGINT AS turn, NULL::INT AS from_seq, coalesce(seq, 0) AS to_seq
    FROM (SELECT DISTINCT day FROM serials) LEFT JOIN scan_cursor USING (day)
    UNION ALL
    SELECT p.day, p.turn, w.to_seq, list_reduce(list_prepend(w.to_seq, hits), lambda here, hit: CASE
        WHEN hit - here BETWEEN 1 AND 20 AND NOT list_has_any(failures, range(here + 1, hit)::INT[])
        THEN hit ELSE here END)
    FROM walk w JOIN passes p ON p.day = w.day AND p.turn = w.turn + 1
)
SELECT batch_no, day, from_seq, to_seq,
    len(list_filter(hits, lambda hit: hit > from_seq AND hit <= to_seq)) AS reached,
    len(list_filter(hits, lambda hit: hit <= from_seq)) AS behind
FROM walk JOIN passes USING (day, turn)
