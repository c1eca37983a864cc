-- uses: layers/clean_records
WITH gaps (rule, record_id, days) AS (
    SELECT 'registration_before_birth', patient_id::VARCHAR, date_of_birth - registration_date FROM kept_patients
    UNION ALL
    SELECT 'encounter_before_birth', encounter_id, date_of_birth - encounter_timestamp::DATE
    FROM kept_encounters JOIN kept_patients USING (patient_id)
    UNION ALL
    SELECT 'encounter_before_registration', encounter_id, registration_date - encounter_timestamp::DATE
    FROM kept_encounters JOIN kept_patients USING (patient_id)
    UNION ALL
    SELECT 'procedure_before_encounter', treatment_id, encounter_timestamp::DATE - procedure_date FROM kept_treatments
)
SELECT rule, record_id, days::INT AS days_early FROM gaps WHERE days > 0
