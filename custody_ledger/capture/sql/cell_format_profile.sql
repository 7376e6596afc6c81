WITH cleaned AS (
    SELECT DISTINCT poll_id,
        regexp_replace(COLUMNS('^(dob|height|weight|booked_date|bail|next_court_date)$'),
            '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')
    FROM page_cells
), shaped AS (
    SELECT *,
        regexp_replace(regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
            AS shape
    FROM (UNPIVOT cleaned ON COLUMNS(* EXCLUDE poll_id) INTO NAME field VALUE cell)
)
SELECT field, shape, count(*) AS cells, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
    min(poll_id) AS first_poll_id, arg_min(cell, poll_id) AS example
FROM shaped
GROUP BY field, shape
