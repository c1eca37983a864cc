-- uses: layers/clean_records
SELECT DISTINCT doctor_id FROM kept_encounters
