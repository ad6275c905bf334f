-- Business keys staged more than once, with distinct rows, exact repeats and deliveries.
WITH rows_ AS (
    SELECT 'patients_raw' AS table_name, patient_id AS key_value, load_timestamp, n FROM (SELECT *, count(*) AS n FROM patients_raw WHERE patient_id IS NOT NULL GROUP BY ALL)
    UNION ALL
    SELECT 'doctors_raw', doctor_id, load_timestamp, n FROM (SELECT *, count(*) AS n FROM doctors_raw WHERE doctor_id IS NOT NULL GROUP BY ALL)
    UNION ALL
    SELECT 'admissions_raw', admission_id, load_timestamp, n FROM (SELECT *, count(*) AS n FROM admissions_raw WHERE admission_id IS NOT NULL GROUP BY ALL)
    UNION ALL
    SELECT 'procedures_raw', procedure_id, load_timestamp, n FROM (SELECT *, count(*) AS n FROM procedures_raw WHERE procedure_id IS NOT NULL GROUP BY ALL)
)
SELECT table_name, key_value,
       CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats,
       CAST(count(DISTINCT load_timestamp) AS BIGINT) AS deliveries
FROM rows_
GROUP BY table_name, key_value
HAVING sum(n) > 1
