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
)
SELECT inmate_id, statute, first(description ORDER BY poll_id DESC, place) AS description,
    min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id, max(counts)::INT AS most_counts,
    bool_or(place = 1) AS ever_first
FROM (SELECT *, count(*) OVER (PARTITION BY poll_id, statute) AS counts FROM listed)
GROUP BY inmate_id, statute
