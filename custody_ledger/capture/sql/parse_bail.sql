WITH cleaned AS (
    SELECT DISTINCT poll_id,
        regexp_replace(COLUMNS('^bail$'),
            '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')
    FROM page_cells
), bails AS (
    SELECT poll_id,
        CASE WHEN regexp_full_match(replace(bail, ',', ''), '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(replace(bail, ',', '') AS DECIMAL(18, 2)) END AS bail_amount,
        CASE WHEN bail = '*NO BOND*' THEN bail END AS bail_status
    FROM cleaned
)
SELECT poll_id,
    CASE WHEN bail_amount = 0 THEN 'zero' WHEN bail_amount <> 0 THEN 'amount'
        WHEN bail_status IS NULL THEN 'invalid' ELSE 'no_bond' END AS kind,
    bail_amount, bail_status
FROM bails
