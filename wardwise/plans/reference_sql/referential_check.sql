-- Staged references whose parent id no staged row delivers.
SELECT 'admissions_raw' AS child_table, 'patient_id' AS child_column, patient_id AS value, CAST(count(*) AS BIGINT) AS rows
FROM admissions_raw
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients_raw WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'admissions_raw', 'doctor_id', doctor_id, count(*) FROM admissions_raw
WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors_raw WHERE doctor_id IS NOT NULL)
GROUP BY doctor_id
UNION ALL
SELECT 'procedures_raw', 'admission_id', admission_id, count(*) FROM procedures_raw
WHERE admission_id IS NOT NULL AND admission_id NOT IN (SELECT admission_id FROM admissions_raw WHERE admission_id IS NOT NULL)
GROUP BY admission_id
UNION ALL
SELECT 'procedures_raw', 'performing_doctor_id', performing_doctor_id, count(*) FROM procedures_raw
WHERE performing_doctor_id IS NOT NULL AND performing_doctor_id NOT IN (SELECT doctor_id FROM doctors_raw WHERE doctor_id IS NOT NULL)
GROUP BY performing_doctor_id
