WITH serials AS (
    SELECT DISTINCT try_strptime(left(inmate_id, 9), '%Y-%m%d')::DATE AS day, substr(inmate_id, 10)::INT AS seq
    FROM inmate
    WHERE regexp_full_match(inmate_id, '\d{4}-\d{7,13}') AND inmate_id NOT LIKE '0000%' AND day IS NOT NULL
), gaps AS (
    SELECT *, seq - lag(seq, 1, 0) OVER (PARTITION BY day ORDER BY seq) - 1 AS gap FROM serials WHERE seq > 0
), needs AS (
    SELECT *, max(gap) OVER (PARTITION BY day ORDER BY seq) AS widest FROM gaps
), limits AS (
    SELECT range::INT AS miss_limit FROM range(1, 51)
)
SELECT miss_limit, count(*) FILTER (widest < miss_limit) AS reached,
    count(*) FILTER (widest >= miss_limit) AS stranded,
    (coalesce(sum(gap) FILTER (widest < miss_limit), 0) + miss_limit * count(DISTINCT day))::BIGINT AS misses,
    count(DISTINCT day) FILTER (widest >= miss_limit) AS days_cut
FROM limits LEFT JOIN needs ON true
GROUP BY miss_limit
