-- Admission fact after one nightly run at 2025-01-01 06:00 into an empty warehouse.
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
)
SELECT CAST(row_number() OVER (ORDER BY admission_id) AS BIGINT) AS admission_key, admission_id,
       CAST(patient_key AS BIGINT) AS patient_key, CAST(doctor_key AS BIGINT) AS doctor_key,
       CAST(strftime(admission_date, '%Y%m%d') AS INTEGER) AS admission_date_key,
       CAST(hour(admission_date) * 100 + minute(admission_date) - minute(admission_date) % 15 AS INTEGER) AS admission_time_key,
       CAST(strftime(discharge_date, '%Y%m%d') AS INTEGER) AS discharge_date_key,
       CAST(hour(discharge_date) * 100 + minute(discharge_date) - minute(discharge_date) % 15 AS INTEGER) AS discharge_time_key,
       room_number, admission_type, diagnosis_code, diagnosis_description, treatment_cost, insurance_claim_amount,
       CAST(date_diff('day', CAST(admission_date AS DATE), CAST(discharge_date AS DATE)) AS INTEGER) AS length_of_stay_days,
       TIMESTAMP '2025-01-01 06:00:00' AS created_date, TIMESTAMP '2025-01-01 06:00:00' AS updated_date
FROM ok
