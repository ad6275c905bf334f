-- Staged admissions after the admissions watermark and up to the run time.
WITH mark AS (
    SELECT last_successful_load FROM load_control_log
    WHERE table_name = 'admissions' ORDER BY updated_date DESC LIMIT 1
)
SELECT a.* FROM admissions_raw a
WHERE a.load_timestamp > (SELECT last_successful_load FROM mark)
  AND a.load_timestamp <= TIMESTAMP '2025-01-02 06:00:00'
