-- Staged admissions the nightly admission load leaves out, with the first failing reason.
WITH adm AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY admission_id
            ORDER BY load_timestamp DESC, patient_id DESC NULLS LAST, doctor_id DESC NULLS LAST,
                     admission_date DESC NULLS LAST, discharge_date DESC NULLS LAST, room_number DESC NULLS LAST,
                     admission_type DESC NULLS LAST, diagnosis_code DESC NULLS LAST,
                     diagnosis_description DESC NULLS LAST, treatment_cost DESC NULLS LAST,
                     insurance_claim_amount DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM admissions_raw
        WHERE admission_id IS NOT NULL AND load_timestamp <= TIMESTAMP '2025-01-01 06:00:00')
    WHERE rn = 1
),
pat AS (
    SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS patient_key
    FROM (SELECT DISTINCT patient_id FROM patients_raw
          WHERE patient_id IS NOT NULL AND load_timestamp <= TIMESTAMP '2025-01-01 06:00:00')
),
doc AS (
    SELECT doctor_id, row_number() OVER (ORDER BY doctor_id) AS doctor_key
    FROM (SELECT DISTINCT doctor_id FROM doctors_raw
          WHERE doctor_id IS NOT NULL AND load_timestamp <= TIMESTAMP '2025-01-01 06:00:00')
),
ok AS (
    SELECT adm.*, pat.patient_key, doc.doctor_key
    FROM adm JOIN pat ON adm.patient_id = pat.patient_id JOIN doc ON adm.doctor_id = doc.doctor_id
    WHERE adm.admission_date IS NOT NULL
      AND CAST(adm.admission_date AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
      AND (adm.discharge_date IS NULL OR CAST(adm.discharge_date AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2025-12-31')
),
classified AS (
    SELECT adm.admission_id, adm.patient_id, adm.doctor_id, adm.load_timestamp, adm.source_file,
           CASE
               WHEN pat.patient_id IS NULL THEN 'unknown_patient'
               WHEN doc.doctor_id IS NULL THEN 'unknown_doctor'
               WHEN adm.admission_date IS NULL
                    OR CAST(adm.admission_date AS DATE) NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' THEN 'bad_admission_date'
               WHEN adm.discharge_date IS NOT NULL
                    AND CAST(adm.discharge_date AS DATE) NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' THEN 'bad_discharge_date'
           END AS reason
    FROM adm LEFT JOIN pat ON adm.patient_id = pat.patient_id LEFT JOIN doc ON adm.doctor_id = doc.doctor_id
)
SELECT * FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT admission_id, patient_id, doctor_id, load_timestamp, source_file, 'null_key'
FROM admissions_raw WHERE admission_id IS NULL AND load_timestamp <= TIMESTAMP '2025-01-01 06:00:00'
