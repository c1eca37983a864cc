SELECT * FROM patients QUALIFY count(patient_id) OVER (PARTITION BY patient_id) > 1
