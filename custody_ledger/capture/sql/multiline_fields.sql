WITH cleaned AS (
    SELECT DISTINCT poll_id,
        regexp_replace(COLUMNS('^(visiting_information|courthouse_location|charges)$'),
            '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')
    FROM page_cells
), pieces AS (
    SELECT poll_id,
        list_filter(
            list_transform(
                regexp_split_to_array(COLUMNS('^(visiting_information|courthouse_location|charges)$'), '[\r\n\t\xa0]'),
                lambda piece: trim(piece, ', ')),
            lambda piece: piece <> '')
    FROM cleaned
), tokens AS (
    SELECT poll_id,
        list_filter(visiting_information, lambda t, i: list_position(visiting_information, t) = i) AS visiting,
        list_filter(courthouse_location, lambda t, i: list_position(courthouse_location, t) = i) AS courthouse,
        list_filter(charges, lambda t, i: list_position(charges, t) = i) AS charged
    FROM pieces
), multiline AS (
    SELECT poll_id,
        array_to_string(visiting, ' ') AS visiting_information,
        array_to_string(courthouse, ' ') AS courthouse_location,
        charged[1] AS statute, charged[2] AS description, len(charged)::INT AS charge_tokens
    FROM tokens
)
SELECT * FROM multiline
