-- One null-key audit row per checked feed.
SELECT 'patients_raw' AS table_name, 'Null Key Fields Check' AS check_name,
       CASE WHEN n > 0 THEN 'FAILED' ELSE 'PASSED' END AS check_result, CAST(n AS BIGINT) AS record_count,
       CASE WHEN n > 0 THEN 'Found ' || n || ' records with null key fields' ELSE '' END AS error_details,
       TIMESTAMP '2025-01-01 06:00:00' AS check_date
FROM (SELECT count(*) FILTER (WHERE patient_id IS NULL OR first_name IS NULL OR last_name IS NULL) AS n FROM patients_raw)
UNION ALL
SELECT 'doctors_raw' AS table_name, 'Null Key Fields Check' AS check_name,
       CASE WHEN n > 0 THEN 'FAILED' ELSE 'PASSED' END AS check_result, CAST(n AS BIGINT) AS record_count,
       CASE WHEN n > 0 THEN 'Found ' || n || ' records with null key fields' ELSE '' END AS error_details,
       TIMESTAMP '2025-01-01 06:00:00' AS check_date
FROM (SELECT count(*) FILTER (WHERE doctor_id IS NULL OR first_name IS NULL OR last_name IS NULL OR specialization IS NULL) AS n FROM doctors_raw)
UNION ALL
SELECT 'admissions_raw' AS table_name, 'Null Key Fields Check' AS check_name,
       CASE WHEN n > 0 THEN 'FAILED' ELSE 'PASSED' END AS check_result, CAST(n AS BIGINT) AS record_count,
       CASE WHEN n > 0 THEN 'Found ' || n || ' records with null key fields' ELSE '' END AS error_details,
       TIMESTAMP '2025-01-01 06:00:00' AS check_date
FROM (SELECT count(*) FILTER (WHERE admission_id IS NULL OR patient_id IS NULL OR doctor_id IS NULL OR admission_date IS NULL) AS n FROM admissions_raw)
