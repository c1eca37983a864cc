-- uses: layers/clean_records
SELECT * EXCLUDE (email, phone_number) FROM kept_patients
