WITH cleaned AS (
    SELECT DISTINCT poll_id,
        regexp_replace(COLUMNS('^(inmate_id|charges)$'),
            '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')
    FROM page_cells WHERE inmate_id IS NOT NULL AND charges IS NOT NULL
), split AS (
    SELECT poll_id, inmate_id,
        list_filter(
            list_transform(regexp_split_to_array(charges, '[\r\n\t\xa0]'), lambda piece: trim(piece, ', ')),
            lambda piece: piece <> '') AS pieces
    FROM cleaned
), listed AS (
    SELECT poll_id, inmate_id, place, pieces[place] AS statute, pieces[place + 1] AS description
    FROM (SELECT *, unnest(range(1, len(pieces) + 1, 2)) AS place FROM split)
), held AS (
    SELECT *, count(*) OVER (PARTITION BY statute) AS bookings FROM (SELECT DISTINCT inmate_id, statute FROM listed)
)
SELECT a.statute AS statute_a, b.statute AS statute_b, count(*) AS together, a.bookings AS bookings_a,
    b.bookings AS bookings_b,
    count(*) * (SELECT count(DISTINCT inmate_id) FROM held) / (a.bookings * b.bookings) AS lift
FROM held a JOIN held b ON a.inmate_id = b.inmate_id AND a.statute < b.statute
GROUP BY a.statute, b.statute, a.bookings, b.bookings
HAVING count(*) >= 2
