WITH cleaned AS (
    SELECT DISTINCT poll_id, origin,
        regexp_replace(COLUMNS(* EXCLUDE (poll_id, origin, checked)),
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
), measures AS (
    SELECT poll_id,
        CASE WHEN regexp_full_match(dob, '\d\d?/\d\d?/\d{4}') AND dob NOT LIKE '%0000'
            THEN try_strptime(dob, '%m/%d/%Y')::DATE END AS date_of_birth,
        CASE WHEN regexp_full_match(booked_date, '\d\d?/\d\d?/\d{4}') AND booked_date NOT LIKE '%0000'
            THEN try_strptime(booked_date, '%m/%d/%Y')::DATE END AS booked_date,
        CASE WHEN regexp_full_match(next_court_date, '\d\d?/\d\d?/\d{4}') AND next_court_date NOT LIKE '%0000'
            THEN try_strptime(next_court_date, '%m/%d/%Y')::DATE END AS next_court_date,
        CASE WHEN regexp_full_match(left(height, 3), '\d{2,3}')
            THEN 12 * height[1]::INT + height[2:3]::INT END AS height,
        CASE WHEN regexp_full_match(weight, '[+-]?\d+') THEN try_cast(weight AS INT) END AS weight
    FROM cleaned
), bails AS (
    SELECT poll_id,
        CASE WHEN regexp_full_match(replace(bail, ',', ''), '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(replace(bail, ',', '') AS DECIMAL(18, 2)) END AS bail_amount,
        CASE WHEN bail = '*NO BOND*' THEN bail END AS bail_status
    FROM cleaned
), typed AS (
    SELECT poll_id, c.inmate_id, c.name, d.date_of_birth, c.race, c.sex, d.height, d.weight, d.booked_date,
        c.housing_location, m.visiting_information, b.bail_amount, b.bail_status, m.statute, m.description,
        d.next_court_date, m.courthouse_location
    FROM cleaned c JOIN multiline m USING (poll_id) JOIN measures d USING (poll_id) JOIN bails b USING (poll_id)
), verdicts AS (
    SELECT poll_id, c.origin, CASE
        WHEN poll_id NOT IN (SELECT poll_id FROM cleaned WHERE COLUMNS(*) IS NOT NULL) THEN 'cells'
        WHEN t.date_of_birth IS NULL THEN 'dob'
        WHEN t.booked_date IS NULL THEN 'booked_date'
        WHEN t.next_court_date IS NULL AND c.next_court_date <> '' THEN 'next_court_date'
        WHEN t.height IS NULL THEN 'height'
        WHEN t.bail_amount IS NULL AND t.bail_status IS NULL THEN 'bail'
        WHEN t.weight IS NULL AND c.origin = 'intake' THEN 'weight' END AS error
    FROM cleaned c JOIN typed t USING (poll_id)
)
SELECT v.poll_id, v.origin, t.* EXCLUDE (poll_id), v.error
FROM verdicts v LEFT JOIN typed t ON t.poll_id = v.poll_id AND v.error IS NULL
