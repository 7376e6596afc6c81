WITH stays AS (
    SELECT inmate_id, timezone('America/Chicago', min(checked))::DATE AS arrived,
        timezone('America/Chicago', min(checked) FILTER (status <> 200))::DATE AS departed
    FROM poll GROUP BY inmate_id
)
SELECT location, count(*) AS hearings, count(*) FILTER (departed - date BETWEEN 0 AND 3) AS departures,
    departures / hearings AS rate
FROM (SELECT DISTINCT inmate_id, date, location FROM court_date) JOIN stays USING (inmate_id)
WHERE date BETWEEN arrived AND coalesce(departed, date)
    AND date + 3 <= (SELECT timezone('America/Chicago', max(checked))::DATE FROM poll)
GROUP BY location
