-- uses: layers/clean_records
SELECT encounter_id, patient_id, doctor_id, hospital_unit, encounter_type, diagnosis, encounter_timestamp, status
FROM kept_encounters
