WITH midnights AS (
    SELECT timezone('America/Chicago', unnest(generate_series(
        timezone('America/Chicago', min(checked))::DATE, timezone('America/Chicago', max(checked))::DATE,
        INTERVAL 1 DAY))) AS as_of
    FROM poll
), known AS (
    SELECT * FROM midnights JOIN poll ON checked <= as_of
), denied AS (
    SELECT as_of, b.inmate_id FROM inmate_bond b JOIN known USING (poll_id)
    GROUP BY ALL HAVING bool_and(b.status IS NOT DISTINCT FROM '*NO BOND*')
)
SELECT as_of, inmate_id, min(checked) AS first_checked
FROM known JOIN denied USING (as_of, inmate_id)
GROUP BY as_of, inmate_id
HAVING bool_and(status = 200) AND min(checked) > as_of - INTERVAL 24 HOUR
