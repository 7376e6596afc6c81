WITH serials AS (
    SELECT DISTINCT try_strptime(left(inmate_id, 9), '%Y-%m%d')::DATE AS day, substr(inmate_id, 10)::INT AS seq
    FROM inmate
    WHERE regexp_full_match(inmate_id, '\d{4}-\d{7,13}') AND inmate_id NOT LIKE '0000%' AND day IS NOT NULL
), lacking AS (
    SELECT *, seq - row_number() OVER (PARTITION BY day ORDER BY seq) AS run
    FROM (SELECT day, max(seq) AS highest, unnest(range(1, max(seq) + 21))::INT AS seq FROM serials GROUP BY day)
    ANTI JOIN serials USING (day, seq)
)
SELECT day, seq, strftime(day, '%Y-%m%d') || printf('%03d', seq) AS inmate_id,
    'https://bookings.example/details?id=' || inmate_id AS address,
    if(seq < highest, 'hole', 'tail') AS kind, (count(*) OVER (PARTITION BY day, run))::INT AS run_length
FROM lacking
