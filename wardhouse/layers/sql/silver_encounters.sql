-- uses: layers/clean_records
SELECT patient_id, * EXCLUDE (patient_id) FROM kept_encounters
