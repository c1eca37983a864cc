SELECT * FROM patients WHERE patient_id IS NULL
