WITH RECURSIVE named AS (
    SELECT *, trim(regexp_replace(upper(name), ' +', ' ', 'g'), ' ') AS spelled
    FROM inmate
    WHERE date_of_birth IS NOT NULL AND spelled NOT IN ('', 'UNKNOWN, UNKNOWN')
), links AS (
    SELECT a.inmate_id AS one, b.inmate_id AS other
    FROM named a JOIN named b USING (date_of_birth),
        LATERAL (SELECT regexp_replace(a.spelled || b.spelled, '[ -~]', '', 'g') AS wide)
    -- levenshtein counts bytes, so small letters stand in for the pair's characters beyond ASCII.
    WHERE levenshtein(translate(a.spelled, wide, 'abcdefghijklmnopqrstuvwxyz'),
        translate(b.spelled, wide, 'abcdefghijklmnopqrstuvwxyz')) <= 2
), reach AS (
    SELECT inmate_id, inmate_id AS linked FROM inmate
    UNION SELECT inmate_id, other FROM reach JOIN links ON linked = one
)
SELECT inmate_id, min(linked) AS person_id, count(*) AS bookings FROM reach GROUP BY inmate_id
