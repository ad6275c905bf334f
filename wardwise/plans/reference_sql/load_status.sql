-- Load health per feed as of 2025-01-01 12:00.
WITH state AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_date DESC) AS rn
        FROM load_control_log WHERE updated_date <= TIMESTAMP '2025-01-01 12:00:00')
    WHERE rn = 1
)
SELECT table_name, load_status, last_successful_load, records_loaded,
       CAST(date_diff('hour', date_trunc('hour', last_successful_load), TIMESTAMP '2025-01-01 12:00:00') AS BIGINT) AS hours_since_last_load,
       CASE
           WHEN date_diff('hour', date_trunc('hour', last_successful_load), TIMESTAMP '2025-01-01 12:00:00') > 24 THEN 'OVERDUE'
           WHEN load_status = 'FAILED' THEN 'FAILED'
           WHEN load_status = 'RUNNING'
                AND date_diff('minute', date_trunc('minute', updated_date), TIMESTAMP '2025-01-01 12:00:00') > 30 THEN 'STUCK'
           ELSE 'OK'
       END AS health_status
FROM state
