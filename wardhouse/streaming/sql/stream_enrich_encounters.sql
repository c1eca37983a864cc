-- uses: layers/clean_records
-- uses: sources/feed_messages
SELECT
    update_id, encounter_id, m.patient_id, status, p.patient_id IS NOT NULL AS patient_known, gender, date_of_birth,
    insurance_type
FROM encounter_messages m LEFT JOIN kept_patients p ON p.patient_id = m.patient_id
