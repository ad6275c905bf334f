-- Latest staged row per admission id: greatest load_timestamp, ties to the greatest row, NULL lowest.
SELECT admission_id, patient_id, doctor_id, admission_date, discharge_date, room_number, admission_type,
       diagnosis_code, diagnosis_description, treatment_cost, insurance_claim_amount, load_timestamp, source_file
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY admission_id
        ORDER BY load_timestamp DESC, patient_id DESC NULLS LAST, doctor_id DESC NULLS LAST,
                 admission_date DESC NULLS LAST, discharge_date DESC NULLS LAST, room_number DESC NULLS LAST,
                 admission_type DESC NULLS LAST, diagnosis_code DESC NULLS LAST,
                 diagnosis_description DESC NULLS LAST, treatment_cost DESC NULLS LAST,
                 insurance_claim_amount DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM admissions_raw
    WHERE admission_id IS NOT NULL
)
WHERE rn = 1
