-- The daily metrics row for 2025-01-01: stays admitted by then, once per procedure.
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
fa AS (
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

),
prc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY procedure_id
            ORDER BY load_timestamp DESC, admission_id DESC NULLS LAST, procedure_code DESC NULLS LAST,
                     procedure_name DESC NULLS LAST, procedure_date DESC NULLS LAST, duration_minutes DESC NULLS LAST,
                     cost DESC NULLS LAST, performing_doctor_id DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM procedures_raw
        WHERE procedure_id IS NOT NULL AND load_timestamp <= TIMESTAMP '2025-01-01 06:00:00')
    WHERE rn = 1
),
fp AS (
    SELECT CAST(row_number() OVER (ORDER BY prc.procedure_id) AS BIGINT) AS procedure_key, prc.procedure_id,
           fa.admission_key,
           CAST(strftime(prc.procedure_date, '%Y%m%d') AS INTEGER) AS procedure_date_key,
           CAST(hour(prc.procedure_date) * 100 + minute(prc.procedure_date) - minute(prc.procedure_date) % 15 AS INTEGER) AS procedure_time_key,
           CAST(doc.doctor_key AS BIGINT) AS performing_doctor_key,
           prc.procedure_code, prc.procedure_name, prc.duration_minutes, prc.cost,
           TIMESTAMP '2025-01-01 06:00:00' AS created_date
    FROM prc JOIN fa ON prc.admission_id = fa.admission_id JOIN doc ON prc.performing_doctor_id = doc.doctor_id
    WHERE prc.procedure_date IS NOT NULL
      AND CAST(prc.procedure_date AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
),
j AS (SELECT fa.*, fp.procedure_key FROM fa LEFT JOIN fp ON fa.admission_key = fp.admission_key WHERE fa.admission_date_key <= 20250101)
SELECT DATE '2025-01-01' AS metric_date,
       CAST(count(*) FILTER (WHERE CAST(created_date AS DATE) = DATE '2025-01-01') AS BIGINT) AS total_admissions,
       CAST(count(*) FILTER (WHERE discharge_date_key = 20250101) AS BIGINT) AS total_discharges,
       CAST(count(*) FILTER (WHERE discharge_date_key IS NULL) AS BIGINT) AS current_occupancy,
       CAST(CAST(CASE WHEN count(length_of_stay_days) = 0 THEN NULL ELSE sign(CAST(sum(length_of_stay_days) AS HUGEINT)) * ((2 * 100 * abs(CAST(sum(length_of_stay_days) AS HUGEINT)) + count(length_of_stay_days)) // (2 * count(length_of_stay_days))) END AS DECIMAL(38,0)) / 100 AS DECIMAL(15,2)) AS average_length_of_stay,
       CAST(sum(treatment_cost) AS DECIMAL(15,2)) AS total_revenue,
       CAST(count(procedure_key) AS BIGINT) AS total_procedures,
       CAST(count(*) FILTER (WHERE CAST(created_date AS DATE) = DATE '2025-01-01' AND admission_type = 'Emergency') AS BIGINT) AS emergency_admissions,
       CAST(count(*) FILTER (WHERE CAST(created_date AS DATE) = DATE '2025-01-01' AND admission_type = 'Elective') AS BIGINT) AS elective_admissions,
       TIMESTAMP '2025-01-01 06:00:00' AS created_date
FROM j
