SELECT 'inmate' AS table_name,
    'inmate_id,name,date_of_birth,race,sex,height,weight,booked_date,_created_at' AS column_names,
    count(*) AS row_count, count(DISTINCT inmate_id) AS bookings, NULL::BIGINT AS max_poll_id
FROM (SELECT DISTINCT * FROM inmate)
UNION ALL
SELECT 'poll', 'poll_id,inmate_id,status,checked', count(*), count(DISTINCT inmate_id), max(poll_id)
FROM (SELECT DISTINCT * FROM poll)
UNION ALL
SELECT 'inmate_bond', 'poll_id,inmate_id,amount,status', count(*), count(DISTINCT inmate_id), max(poll_id)
FROM (SELECT DISTINCT * FROM inmate_bond)
UNION ALL
SELECT 'inmate_charges', 'poll_id,inmate_id,statute,description', count(*), count(DISTINCT inmate_id), max(poll_id)
FROM (SELECT DISTINCT * FROM inmate_charges)
UNION ALL
SELECT 'court_date', 'poll_id,inmate_id,date,location', count(*), count(DISTINCT inmate_id), max(poll_id)
FROM (SELECT DISTINCT * FROM court_date)
UNION ALL
SELECT 'inmate_housing', 'poll_id,inmate_id,location', count(*), count(DISTINCT inmate_id), max(poll_id)
FROM (SELECT DISTINCT * FROM inmate_housing)
UNION ALL
SELECT 'visitation', 'poll_id,inmate_id,visitation', count(*), count(DISTINCT inmate_id), max(poll_id)
FROM (SELECT DISTINCT * FROM visitation)
