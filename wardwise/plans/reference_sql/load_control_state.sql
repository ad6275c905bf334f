-- Latest control row per feed.
SELECT table_name, last_load_date, last_successful_load, load_status, records_loaded, created_date, updated_date
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_date DESC) AS rn FROM load_control_log)
WHERE rn = 1
