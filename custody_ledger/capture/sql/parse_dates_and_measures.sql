WITH cleaned AS (
    SELECT DISTINCT poll_id,
        regexp_replace(COLUMNS('^(dob|booked_date|next_court_date|height|weight)$'),
            '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')
    FROM page_cells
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
)
SELECT * FROM measures
