-- Patient dimension after one run at 2025-01-01 06:00 into an empty warehouse.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY patient_id
            ORDER BY load_timestamp DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                     date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, phone DESC NULLS LAST,
                     email DESC NULLS LAST, address_line1 DESC NULLS LAST, city DESC NULLS LAST,
                     state DESC NULLS LAST, zip_code DESC NULLS LAST, insurance_provider DESC NULLS LAST,
                     emergency_contact_name DESC NULLS LAST, emergency_contact_phone DESC NULLS LAST,
                     source_file DESC NULLS LAST) AS rn
        FROM patients_raw
        WHERE patient_id IS NOT NULL AND load_timestamp <= TIMESTAMP '2025-01-01 06:00:00')
    WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY patient_id) AS BIGINT) AS patient_key,
       patient_id, first_name, last_name, date_of_birth, gender, phone, email, address_line1, city, state,
       zip_code, insurance_provider, emergency_contact_name, emergency_contact_phone,
       TIMESTAMP '2025-01-01 06:00:00' AS effective_start_date, CAST(NULL AS TIMESTAMP) AS effective_end_date,
       true AS is_current, TIMESTAMP '2025-01-01 06:00:00' AS created_date, TIMESTAMP '2025-01-01 06:00:00' AS updated_date
FROM latest
