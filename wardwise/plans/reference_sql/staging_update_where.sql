-- The patient feed with a new phone and email on every row of the smallest patient id.
SELECT patient_id, first_name, last_name, date_of_birth, gender,
       CASE WHEN patient_id = (SELECT min(patient_id) FROM patients_raw) THEN '(555) 010-0000' ELSE phone END AS phone,
       CASE WHEN patient_id = (SELECT min(patient_id) FROM patients_raw) THEN 'changed@mail.test' ELSE email END AS email,
       address_line1, city, state, zip_code, insurance_provider, emergency_contact_name, emergency_contact_phone,
       load_timestamp, source_file
FROM patients_raw
